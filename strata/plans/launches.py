"""Launch records from landed API documents, and the reports built on them.

``space_api`` holds one JSON document per row for six endpoints. Bodies are
parsed with declared schemas; bodies that do not parse are set aside in a
quarantine table; for each (endpoint, doc_id) only the latest fetch counts.
Lookups by id (rocket, pad, payload, core) are joins: rockets, pads and
landing pads are fixed reference sets and are broadcast, payloads and cores
grow with the launches and are joined by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_last
from strata.operators.numbering import number_in_order
from strata.sources.tables import read_table

CORRUPT = "_corrupt_record"

CORE_ENTRY = ("struct<core:string, flight:int, gridfins:boolean, reused:boolean, legs:boolean, "
              "landpad:string, landing_success:boolean, landing_attempt:boolean, landing_type:string>")

SCHEMAS = {
    "launches": ("id string, flight_number long, name string, date_utc string, success boolean, "
                 f"rocket string, launchpad string, payloads array<string>, cores array<{CORE_ENTRY}>, "
                 "details string"),
    "payloads": "id string, mass_kg double, orbit string, customers array<string>, type string",
    "cores": "id string, block double, reuse_count int, serial string",
    "rockets": "id string, name string, active boolean",
    "launchpads": "id string, name string, latitude double, longitude double, region string",
    "landpads": "id string, name string, type string",
}


@dataclass(frozen=True)
class LaunchDocuments:
    """The latest valid document of each endpoint, one DataFrame per endpoint."""

    launches: DataFrame
    payloads: DataFrame
    cores: DataFrame
    rockets: DataFrame
    launchpads: DataFrame
    landpads: DataFrame
    quarantine: DataFrame

    @classmethod
    def parse(cls, space_api: DataFrame) -> "LaunchDocuments":
        parsed = {}
        bad = []
        for endpoint, schema in SCHEMAS.items():
            rows = space_api.filter(F.col("endpoint") == endpoint)
            doc = F.from_json("body", f"{schema}, {CORRUPT} string",
                              {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
            with_doc = rows.select("endpoint", "doc_id", "fetched_at", "body", doc.alias("d"))
            bad.append(with_doc.filter(F.col(f"d.{CORRUPT}").isNotNull() | F.col("d").isNull())
                       .select("endpoint", "doc_id", "fetched_at", "body"))
            good = (with_doc.filter(F.col("d").isNotNull() & F.col(f"d.{CORRUPT}").isNull())
                    .select("doc_id", "fetched_at", "d"))
            latest = keep_last(good, ["doc_id"], ["fetched_at"])
            parsed[endpoint] = latest.select("doc_id", *[F.col(f"d.{f}").alias(f) for f in _top_fields(schema)])
        quarantine = bad[0]
        for b in bad[1:]:
            quarantine = quarantine.unionByName(b)
        return cls(quarantine=quarantine, **parsed)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LaunchDocuments":
        return cls.parse(read_table(spark, data_dir, "space_api"))


def _top_fields(schema: str) -> list[str]:
    """Top-level field names of a DDL schema string, skipping ``id``."""
    names, depth, token = [], 0, ""
    for ch in schema + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            name = token.strip().split()[0]
            if name != "id":
                names.append(name)
            token = ""
        else:
            token += ch
    return names


def _bool_text(c: Column) -> Column:
    return F.when(c.isNull(), "None").when(c, "True").otherwise("False")


def _whole_text(c: Column) -> Column:
    """A number as text, without a trailing ``.0`` when it is whole."""
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))


# ---------------------------------------------------------------- launch table

def picked_launches(docs: LaunchDocuments, cutoff: str | None = None, excluded_rocket: str = "Kestrel 1") -> DataFrame:
    """Single-core, single-payload launches, up to ``cutoff`` if given, with what their rocket, pad, payload and core say."""
    launches = (docs.launches
                .filter((F.size("cores") == 1) & (F.size("payloads") == 1))
                .withColumn("date", F.to_date(F.substring("date_utc", 1, 10))))
    if cutoff is not None:
        launches = launches.filter(F.col("date") <= F.lit(cutoff).cast("date"))
    rockets = F.broadcast(docs.rockets.select(F.col("doc_id").alias("rocket"),
                                              F.col("name").alias("boosterversion")))
    pads = F.broadcast(docs.launchpads.select(F.col("doc_id").alias("launchpad"),
                                              F.col("name").alias("launchsite"), "longitude", "latitude"))
    payloads = docs.payloads.select(F.col("doc_id").alias("_payload"), "orbit",
                                    F.col("mass_kg").alias("payloadmass"))
    cores = docs.cores.select(F.col("doc_id").alias("_core"), "block",
                              F.col("reuse_count").alias("reusedcount"), "serial")
    core = F.get(F.col("cores"), 0)
    return (launches.withColumn("_payload", F.get(F.col("payloads"), 0))
            .withColumn("_core", core["core"])
            .join(rockets, "rocket", "left")
            .filter(~F.col("boosterversion").eqNullSafe(excluded_rocket))
            .join(pads, "launchpad", "left")
            .join(payloads, "_payload", "left")
            .join(cores, "_core", "left")
            .select("date_utc", "flight_number", "doc_id", "date", "boosterversion", "payloadmass",
                    "orbit", "launchsite",
                    F.concat_ws(" ", _bool_text(core["landing_success"]),
                                F.coalesce(core["landing_type"], F.lit("None"))).alias("outcome"),
                    core["flight"].alias("flights"), core["gridfins"].alias("gridfins"),
                    core["reused"].alias("reused"), core["legs"].alias("legs"),
                    core["landpad"].alias("landingpad"),
                    "block", "reusedcount", "serial", "longitude", "latitude"))


def launch_records(docs: LaunchDocuments, cutoff: str = "2020-11-13",
                   excluded_rocket: str = "Kestrel 1") -> DataFrame:
    """Single-core, single-payload launches up to ``cutoff``, enriched and renumbered."""
    rows = picked_launches(docs, cutoff, excluded_rocket)
    numbered = number_in_order(
        rows, ["date_utc", "flight_number", "doc_id"], "flightnumber",
        lead_numeric=F.unix_micros(F.try_to_timestamp(F.col("date_utc"))).cast("double"))
    mean_mass = numbered.agg(F.avg("payloadmass")).first()[0]
    return numbered.select(
        F.col("flightnumber").cast("int"), "date", "boosterversion",
        F.coalesce(F.col("payloadmass"), F.lit(mean_mass).cast("double")).alias("payloadmass"),
        "orbit", "launchsite", "outcome", "flights", "gridfins", "reused", "legs", "landingpad",
        F.col("block").cast("double"), "reusedcount", "serial", "longitude", "latitude")


BAD_OUTCOMES = ["False ASDS", "False Ocean", "False RTLS", "None ASDS", "None None"]


def label_landing_outcomes(records: DataFrame) -> DataFrame:
    """Landing class: 0 for a failed or unattempted landing, 1 otherwise."""
    bad = F.col("outcome").startswith("False") | F.col("outcome").startswith("None")
    return records.withColumn("class", F.when(bad, 0).otherwise(1).cast("int"))


#: Encoded values written by one task.
FEATURES_PER_TASK = 2 ** 23
ENCODED = ["orbit", "launchsite", "landingpad", "serial"]
NUMERIC = ["flightnumber", "payloadmass", "flights", "gridfins", "reused", "legs", "block", "reusedcount"]


def launch_features(labelled: DataFrame) -> DataFrame:
    """Indicators of four categorical columns, then eight numbers, as one array.

    The levels of the categorical columns are one row, as wide as each row of
    the output, and every launch is encoded from its places among them. So the
    plan stays small however many levels there are.
    """
    # One row: the sorted levels of each column and the names of all features.
    levels = labelled.agg(*[F.sort_array(F.collect_set(c)).alias(f"_{c}") for c in ENCODED])

    def named(c: str) -> Column:
        return F.transform(f"_{c}", lambda level: F.concat(F.lit(f"{c}_"), level.cast("string")))

    levels = levels.withColumn("feature_names", F.concat(*map(named, ENCODED), F.array(*[F.lit(c) for c in NUMERIC])))

    def indicators(c: str) -> Column:
        n, at = F.size(f"_{c}"), F.coalesce(F.array_position(f"_{c}", F.col(c)), F.lit(0)).cast("int")
        zeros = lambda count: F.array_repeat(F.lit(0.0), count)
        return F.when(at == 0, zeros(n)).otherwise(F.concat(zeros(at - 1), F.array(F.lit(1.0)), zeros(n - at)))

    numbers = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    return labelled.crossJoin(F.broadcast(levels)).select(
        "flightnumber", F.concat(*[indicators(c) for c in ENCODED], numbers).alias("features"), "feature_names")


def launch_success_rates(labelled: DataFrame) -> DataFrame:
    """Landing success rate by orbit, launch year and site, in one pass."""
    keyed = labelled.select(
        "class",
        F.explode(F.array(
            F.struct(F.lit("orbit").alias("dimension"), F.col("orbit").alias("value")),
            F.struct(F.lit("year").alias("dimension"), F.year("date").cast("string").alias("value")),
            F.struct(F.lit("launchsite").alias("dimension"), F.col("launchsite").alias("value")),
        )).alias("k"))
    return (keyed.filter(F.col("k.value").isNotNull())
            .groupBy(F.col("k.dimension").alias("dimension"), F.col("k.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("launches"), F.avg("class").alias("rate"))
            .withColumn("stderr", F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("launches"))))


def _dashboard_rows(labelled: DataFrame, site: str, lo: float, hi: float) -> DataFrame:
    rows = labelled.filter(F.col("payloadmass").between(lo, hi))
    if site != "ALL":
        rows = rows.filter(F.col("launchsite") == site)
    return rows


def success_breakdown(labelled: DataFrame, site: str = "ALL", lo: float = 0,
                      hi: float = 10000) -> DataFrame:
    rows = _dashboard_rows(labelled, site, lo, hi)
    if site == "ALL":
        return (rows.groupBy(F.col("launchsite").alias("label"))
                .agg(F.sum("class").cast("long").alias("launches")))
    return (rows.groupBy(F.col("class").cast("string").alias("label"))
            .agg(F.count(F.lit(1)).alias("launches")))


def payload_slice(labelled: DataFrame, site: str = "ALL", lo: float = 0,
                  hi: float = 10000) -> DataFrame:
    return _dashboard_rows(labelled, site, lo, hi).select(
        "flightnumber", "launchsite", "payloadmass", "class",
        F.col("boosterversion").alias("booster_category"))


def launch_map_cells(labelled: DataFrame, cell: float = 0.01) -> DataFrame:
    rows = labelled.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (rows.groupBy(F.floor(F.col("latitude") / cell).cast("long").alias("cell_lat"),
                         F.floor(F.col("longitude") / cell).cast("long").alias("cell_lon"),
                         "launchsite")
            .agg(F.count_if(F.col("class") == 1).cast("long").alias("successes"),
                 F.count_if(F.col("class") == 0).cast("long").alias("failures")))


def _equal_width_bin(c: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``bins`` equal-width bins from lo to hi, the last closed on the right."""
    if hi == lo:
        return F.lit(1)
    return F.least(F.floor((c - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1, F.lit(bins))


def scatter_bins(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """Counts behind the flight-number against payload scatter, by landing class."""
    rows = labelled.filter(F.col("flightnumber").isNotNull() & F.col("payloadmass").isNotNull())
    r = rows.agg(F.min("flightnumber"), F.max("flightnumber"), F.min("payloadmass"), F.max("payloadmass")).first()
    if r[0] is None:
        return labelled.sparkSession.createDataFrame([], "x_bin int, y_bin int, class int, rows long")
    x = _equal_width_bin(F.col("flightnumber").cast("double"), float(r[0]), float(r[1]), bins)
    y = _equal_width_bin(F.col("payloadmass"), float(r[2]), float(r[3]), bins)
    return (rows.groupBy(x.alias("x_bin"), y.alias("y_bin"), "class")
            .agg(F.count(F.lit(1)).alias("rows")))


EARTH_RADIUS_KM = 6373.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula."""
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(F.greatest(1 - a, F.lit(0.0))))


def launchpad_distances(docs: LaunchDocuments) -> DataFrame:
    """Distance between every ordered pair of launch pads, and each pad's nearest.

    Pads are a fixed reference set, so the pair table has a fixed size; the
    pad list is broadcast to the pair join.
    """
    pads = docs.launchpads.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = pads.select(F.col("doc_id").alias("a_id"), F.col("name").alias("from_site"),
                    F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = pads.select(F.col("doc_id").alias("b_id"), F.col("name").alias("to_site"),
                    F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    pairs = a.join(F.broadcast(b), F.col("a_id") != F.col("b_id"))
    dist = pairs.withColumn("distance_km", haversine_km(F.col("a_lat"), F.col("a_lon"),
                                                        F.col("b_lat"), F.col("b_lon")))
    w = Window.partitionBy("a_id").orderBy(F.col("distance_km").asc(), F.col("to_site").asc())
    return dist.select("from_site", "to_site", "distance_km",
                       (F.row_number().over(w) == 1).alias("nearest"))


def nearest_landmarks(docs: LaunchDocuments, landmarks: DataFrame) -> DataFrame:
    """The closest landmark of each kind to each launch pad, with its distance.

    Pads are a fixed reference set, so each landmark meets the same few pads
    however many landmarks there are, and only the closest of a task leaves it.
    Equal distances go to the smaller id. Coordinates outside the globe are
    missing.
    """
    on_globe = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    pads = docs.launchpads.filter(on_globe).select(F.col("doc_id").alias("site_id"), F.col("name").alias("site"),
                                                   F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    closest = F.min(F.struct(distance.alias("distance_km"), "landmark_id", F.col("name").alias("landmark_name")))
    return (landmarks.filter(on_globe).crossJoin(F.broadcast(pads)).groupBy("site_id", "site", "kind").agg(closest.alias("closest"))
            .select("site_id", "site", "kind", "closest.landmark_id", "closest.landmark_name", "closest.distance_km"))


def nearest_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_landmarks(LaunchDocuments.load(spark, data_dir), read_table(spark, data_dir, "landmarks"))


# ---------------------------------------------------------------- flat launch log

def launch_log(docs: LaunchDocuments) -> DataFrame:
    """One flat row per dated launch, the table the SQL tasks read."""
    return launch_rows(docs).drop("doc_id")


def launch_rows(docs: LaunchDocuments) -> DataFrame:
    """The rows of ``launch_log`` with the ids of their launch documents."""
    launches = docs.launches.filter(F.col("date_utc").isNotNull())
    first_core = F.get(F.col("cores"), 0)
    rockets = F.broadcast(docs.rockets.select(F.col("doc_id").alias("rocket"), F.col("name").alias("_rocket")))
    pads = F.broadcast(docs.launchpads.select(F.col("doc_id").alias("launchpad"),
                                              F.col("name").alias("launch_site")))
    cores = docs.cores.select(F.col("doc_id").alias("_core"), F.col("block").alias("_block"))
    payload_ids = launches.select(F.col("doc_id").alias("_launch"),
                                  F.posexplode("payloads").alias("_pos", "_payload"))
    payload_docs = docs.payloads.select(F.col("doc_id").alias("_payload"), "mass_kg",
                                        F.get(F.col("customers"), 0).alias("_customer"))
    per_launch = (payload_ids.join(payload_docs, "_payload", "left")
                  .groupBy("_launch")
                  .agg(F.sum("mass_kg").alias("payload_mass_kg"),
                       F.min_by("_customer", "_pos").alias("customer")))
    attempted = F.coalesce(first_core["landing_attempt"], F.lit(False))
    result = (F.when(first_core["landing_success"].isNull(), "Unknown")
              .when(first_core["landing_success"], "Success").otherwise("Failure"))
    place = (F.when(first_core["landing_type"] == "ASDS", " (drone ship)")
             .when(first_core["landing_type"] == "RTLS", " (ground pad)")
             .when(first_core["landing_type"] == "Ocean", " (ocean)").otherwise(""))
    landing = F.when((F.size("cores") < 1) | ~attempted, "No attempt").otherwise(F.concat(result, place))
    booster = F.when(F.col("_block").isNotNull(),
                     F.concat(F.col("_rocket"), F.lit(" block "), _whole_text(F.col("_block")))
                     ).otherwise(F.col("_rocket"))
    return (launches.withColumn("_core", first_core["core"])
            .join(rockets, "rocket", "left")
            .join(pads, "launchpad", "left")
            .join(cores, "_core", "left")
            .join(per_launch, launches["doc_id"] == per_launch["_launch"], "left")
            .select("doc_id", F.col("flight_number").cast("long"),
                    F.to_date(F.substring("date_utc", 1, 10)).alias("date"),
                    booster.alias("booster_version"), "launch_site",
                    F.col("payload_mass_kg").cast("double"), "customer",
                    F.when(F.col("success").isNull(), None)
                     .when(F.col("success"), "Success").otherwise("Failure").alias("mission_outcome"),
                    landing.alias("landing_outcome")))


# ---------------------------------------------------------------- SQL tasks on the log

def launch_sites(log: DataFrame) -> DataFrame:
    return log.filter(F.col("launch_site").isNotNull()).select("launch_site").distinct()


def launches_by_site_prefix(log: DataFrame, prefix: str = "Cape", k: int = 5) -> DataFrame:
    return (log.filter(F.lower("launch_site").startswith(prefix.lower()))
            .orderBy(F.col("date").asc_nulls_last(), F.col("flight_number").asc_nulls_last()).limit(k))


def customer_payload(log: DataFrame, customer: str = "Orbitline Systems") -> DataFrame:
    return (log.filter(F.col("customer") == customer)
            .agg(F.sum("payload_mass_kg").cast("double").alias("total_payload_mass")))


def booster_mean_payload(log: DataFrame, version: str = "Kestrel 9 block 3") -> DataFrame:
    return (log.filter(F.col("booster_version") == version)
            .agg(F.avg("payload_mass_kg").alias("avg_payload_mass")))


def first_landing_date(log: DataFrame, outcome: str = "Success (ground pad)") -> DataFrame:
    return log.filter(F.col("landing_outcome") == outcome).agg(F.min("date").alias("first_date"))


def boosters_in_payload_range(log: DataFrame, lo: float = 4000, hi: float = 6000,
                              outcome: str = "Success (drone ship)") -> DataFrame:
    return (log.filter((F.col("landing_outcome") == outcome)
                       & (F.col("payload_mass_kg") > lo) & (F.col("payload_mass_kg") < hi))
            .select("flight_number", "booster_version"))


def mission_outcome_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("mission_outcome").agg(F.count("mission_outcome").alias("total"))


def max_payload_boosters(log: DataFrame) -> DataFrame:
    top = log.agg(F.max("payload_mass_kg")).first()[0]
    return (log.filter(F.col("payload_mass_kg") == F.lit(top))
            .select("flight_number", "booster_version", "payload_mass_kg"))


def failed_landings_by_month(log: DataFrame, year: int = 2015,
                             outcome: str = "Failure (drone ship)") -> DataFrame:
    return (log.filter((F.year("date") == year) & (F.col("landing_outcome") == outcome))
            .select("flight_number", F.date_format("date", "MM").alias("month_name"),
                    "landing_outcome", "booster_version", "launch_site"))


def landing_outcome_ranking(log: DataFrame, lo: str = "2010-06-04", hi: str = "2017-03-20") -> DataFrame:
    counts = (log.filter(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
              .groupBy("landing_outcome").agg(F.count(F.lit(1)).alias("outcome_count")))
    # One row per outcome label: a handful of rows.
    w = Window.orderBy(F.col("outcome_count").desc())
    return counts.withColumn("outcome_rank", F.dense_rank().over(w).cast("int"))


# ---------------------------------------------------------------- jobs

def _docs(spark: SparkSession, data_dir: str) -> LaunchDocuments:
    return LaunchDocuments.load(spark, data_dir)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_landing_outcomes(launch_records(_docs(spark, data_dir)))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_log(_docs(spark, data_dir))


def launch_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch table; also writes it as CSV and the quarantined bodies as parquet."""
    from strata.session import new_work_dir
    from strata.sources.files import write_csv
    docs = _docs(spark, data_dir)
    out = new_work_dir(spark, "launch-records")
    docs.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    records = launch_records(docs).checkpoint()
    write_csv(records, f"{out}/launch_records_csv")
    return records


def label_landing_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled launch table; also written as CSV."""
    from strata.session import new_work_dir
    from strata.sources.files import write_csv
    labelled = _labelled(spark, data_dir).checkpoint()
    write_csv(labelled, f"{new_work_dir(spark, 'launch-labels')}/labelled_csv")
    return labelled


def launch_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded model input; also written as a wide CSV named by feature."""
    from strata.session import new_work_dir
    from strata.sources.files import write_wide_csv
    labelled = _labelled(spark, data_dir).checkpoint()
    features = launch_features(labelled)
    names = features.select("feature_names").first()
    if names is not None:
        # Few launches take little room until they are encoded, so tasks are sized by the encoded values.
        features = launch_features(labelled.repartition(labelled.count() * len(names[0]) // FEATURES_PER_TASK + 1, "flightnumber"))
        write_wide_csv(features, "flightnumber", "features", names[0], f"{new_work_dir(spark, 'launch-features')}/features_csv")
    return features


def launch_success_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_success_rates(_labelled(spark, data_dir))


def success_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_breakdown(_labelled(spark, data_dir))


def payload_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_slice(_labelled(spark, data_dir))


def launch_map_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_map_cells(_labelled(spark, data_dir))


def scatter_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter_bins(_labelled(spark, data_dir))


def launchpad_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return launchpad_distances(_docs(spark, data_dir))


def launch_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat launch log; also saved as the catalog table ``launch_log``, replacing any earlier one."""
    from strata.sources.files import replace_table
    return replace_table(_log(spark, data_dir), "launch_log")


def _on_log(task):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return task(_log(spark, data_dir))
    run.__name__ = f"{task.__name__}_job"
    run.__doc__ = task.__doc__
    return run


launch_sites_job = _on_log(launch_sites)
launches_by_site_prefix_job = _on_log(launches_by_site_prefix)
customer_payload_job = _on_log(customer_payload)
booster_mean_payload_job = _on_log(booster_mean_payload)
first_landing_date_job = _on_log(first_landing_date)
boosters_in_payload_range_job = _on_log(boosters_in_payload_range)
mission_outcome_counts_job = _on_log(mission_outcome_counts)
max_payload_boosters_job = _on_log(max_payload_boosters)
failed_landings_by_month_job = _on_log(failed_landings_by_month)
landing_outcome_ranking_job = _on_log(landing_outcome_ranking)
