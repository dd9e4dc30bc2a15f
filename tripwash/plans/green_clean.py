"""The green trip cleaning job: raw monthly file -> cleaned, encoded,
coordinate-enriched table plus its audit lookup.

Order matters and is kept: deduplication precedes ``abs`` (so a refund and
its trip both survive), imputation precedes outlier repair, each repair is
fitted on the output of the earlier ones, the fare regression sees repaired
distances, and the total bins see the recomputed total.

The job runs in stages, each written as parquet under the run folder:

``base``      dedup, abs, spelling fixes, parsing, month filter, constant fills
``repaired``  group-median and mode imputation, the seven outlier repairs,
              recomputed total
``gazetteer`` the grown location gazetteer, a new version beside the run
``trips``     row key, bins, ISO week and its dates, flag map, one-hot
              columns, shared location codes and coordinates: the final
              table; then its CSV copy and the audit lookup

A stage whose output is complete (Spark's ``_SUCCESS`` marker) is read back
instead of recomputed, so a stopped run resumes where it stopped.  Writing
stages as parquet also cuts the lineage, and lets every fit pass read only
the columns it needs.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripwash.functions.columns import col
from tripwash.functions.dates import iso_week, iso_week_range, month_window
from tripwash.functions.numbers import round_half_even, round_half_even_value
from tripwash.operators import clean, encode, enrich, impute, outliers
from tripwash.operators.stats import (bounds_from, join_table, moment_aggs, one_row, outside,
                                      small_table, strictly_within, within)
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources import files
from tripwash.sources.schemas import (AUDIT_LOOKUP_SCHEMA, CLEAN_PAYMENT_TYPES,
                                      RATE_TYPES, TOTAL_PARTS, TRIP_TYPES, VENDORS)
from tripwash.sources.tables import green_raw, read_table

PICKUP, DROPOFF = "lpep_pickup_datetime", "lpep_dropoff_datetime"

# Audit labels of the two five-bin discretisations, bin 0 first.
DISTANCE_BIN_LABELS = ["Short", "Medium", "Long", "Very Long", "Extremely Long"]
TOTAL_BIN_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]

# Store-and-forward flag codes.
FLAG_CODES = {"N": 0, "Y": 1}

# Declared one-hot categories per column, applied in this order.
ONE_HOT = {"payment_type": CLEAN_PAYMENT_TYPES, "rate_type": RATE_TYPES,
           "trip_type": TRIP_TYPES, "vendor": VENDORS}

GROUP_KEYS = ["payment_type", "rate_type"]

STAGES = ("base", "repaired", "gazetteer_version", "trips")

PARAMETER_SCHEMA = StructType([
    StructField("step", StringType()), StructField("parameter", StringType()),
    StructField("group_key", StringType()), StructField("value", DoubleType()),
    StructField("text_value", StringType())])


@dataclass
class GreenCleaning:
    """One run of the green cleaning; ``run_dir`` holds its stage outputs."""

    spark: SparkSession
    raw: DataFrame
    gazetteer: DataFrame
    candidates: DataFrame
    run_dir: str
    period: tuple[int, int] = DEFAULT_PERIOD
    parameters: list[tuple] = field(default_factory=list)
    group_parameters: list[DataFrame] = field(default_factory=list)

    # ------------------------------------------------------------ helpers
    def _stage(self, name: str, compute) -> DataFrame:
        return files.reuse_stage_output(self.spark, f"{self.run_dir}/{name}", compute)

    def _record(self, step: str, params: dict) -> None:
        for key, value in params.items():
            text = value if isinstance(value, str) else None
            number = float(value) if value is not None and text is None else None
            self.parameters.append((step, key, None, number, text))

    def _record_groups(self, step: str, stats: DataFrame, keys: list[str]) -> None:
        """One row per group and statistic; the group table stays a table."""
        names = {c: c.lstrip("_") for c in stats.columns if c not in keys}
        self.group_parameters.append(
            stats.select(F.concat_ws("|", *keys).alias("group_key"),
                         *[F.col(c).cast("double").alias(name) for c, name in names.items()])
            .unpivot(["group_key"], list(names.values()), "parameter", "value")
            .select(F.lit(step).alias("step"), "parameter", "group_key", "value",
                    F.lit(None).cast("string").alias("text_value")))

    # ------------------------------------------------------------ stages
    def base(self) -> DataFrame:
        """Dedup, abs, spelling fixes, parsing, month filter, constant fills."""
        def compute() -> DataFrame:
            start, end = month_window(*self.period)
            df = clean.dedup_rows(self.raw)
            df = clean.abs_measures(df)
            df = clean.replace_values(df, "payment_type", {"Uknown": "Unknown"})
            df = clean.parse_timestamps(df, [PICKUP, DROPOFF])
            df = clean.keep_period(df, PICKUP, start, end)
            df = clean.replace_values(df, "passenger_count", {333.0: 3.0})
            return impute.fill_constant(df, {"congestion_surcharge": 0.0, "ehail_fee": 0.0})
        return self._stage("base", compute)

    def repaired(self) -> DataFrame:
        """Imputation and the seven outlier repairs.

        Each step is fitted on the output of the steps before it, exactly as
        if they ran one after another.  Because every repair touches its own
        column, the fits share passes: a fit only waits for the steps that
        change its inputs (the fills, and for the fare line the repaired
        distance), so the stage needs four global and three grouped
        aggregate jobs, then one projection.
        """
        def compute() -> DataFrame:
            return self._repair(self.base())
        return self._stage("repaired", compute)

    def _repair(self, base: DataFrame) -> DataFrame:
        pc, tax, extra = col("passenger_count"), col("mta_tax"), col("extra")
        tip, toll, dist, fare = (col("tip_amount"), col("tolls_amount"), col("trip_distance"),
                                 col("fare_amount"))
        mode_cols = ["payment_type", "passenger_count", "store_and_fwd_flag"]
        nonzero_toll = F.when(toll != F.lit(0.0), toll)

        # Pass A, on the base: modes, and the statistics of columns that no
        # earlier step changes (tax median; tip, distance and toll moments).
        a = one_row(base.agg(
            *[F.mode(col(c), deterministic=True).alias(f"mode_{i}") for i, c in enumerate(mode_cols)],
            F.median(tax).alias("tax_median"),
            *moment_aggs(tip, "tip"), *moment_aggs(dist, "dist"), *moment_aggs(nonzero_toll, "toll"),
            F.mode(nonzero_toll, deterministic=True).alias("toll_mode")))
        medians, medians_local = small_table(impute.group_medians(base, "extra", GROUP_KEYS,
                                                                  "__extra_median"))
        modes = {c: a[f"mode_{i}"] for i, c in enumerate(mode_cols)}
        self.fitted_modes = modes
        tip_b, dist_b, toll_b = (bounds_from(a, "tip", 3), bounds_from(a, "dist", 5),
                                 bounds_from(a, "toll", 3))
        tax_median, toll_mode = a["tax_median"], a["toll_mode"]
        self._record("impute_mode", modes)
        self._record_groups("impute_extra_median", medians, GROUP_KEYS)

        # Fills: group-median extra (else 0), then modes.
        filled = join_table(base, medians, medians_local, GROUP_KEYS, "left")
        filled = filled.select([F.coalesce(extra, F.col("__extra_median"), F.lit(0.0)).alias(c)
                                if c == "extra" else col(c) for c in base.columns])
        filled = filled.fillna({c: v for c, v in modes.items() if v is not None})

        # Pass B, on the filled rows: passenger and off-median tax moments,
        # the distance inlier mean; per group: extra statistics, tip means.
        off_median_tax = F.when(tax != F.lit(tax_median), tax)
        b = one_row(filled.agg(*moment_aggs(pc, "pc"), *moment_aggs(off_median_tax, "tax"),
                               F.avg(F.when(within(dist, dist_b), dist)).alias("dist_mean")))
        pc_b, tax_b = bounds_from(b, "pc", 4), bounds_from(b, "tax", 4)
        dist_fill = round_half_even_value(b["dist_mean"], 2)
        extra_stats, extra_local = small_table(outliers.group_sigma_stats(
            filled, "extra", ["rate_type", "payment_type"]))
        tip_means, tips_local = small_table(
            filled.where(col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.avg(F.when(within(tip, tip_b), tip)).alias("__raw"))
            .where(F.col("__raw").isNotNull())
            .select("payment_type", round_half_even(F.col("__raw"), 1).alias("__tip_mean")))
        self._record_groups("repair_extra", extra_stats, ["rate_type", "payment_type"])
        self._record_groups("repair_tip_amount", tip_means, ["payment_type"])

        # Pass C: passenger inlier median; first fare line on repaired distance.
        dist_fixed = F.when(outside(dist, dist_b), F.lit(dist_fill)).otherwise(dist) if dist_b.active else dist
        c = one_row(filled.agg(F.median(F.when(strictly_within(pc, pc_b), pc)).alias("pc_median"),
                               *outliers.line_aggs(dist_fixed, fare, "l1")))
        first = outliers.line_from(c, "l1")
        flagged = outliers.regression_flag(dist_fixed, fare, first, 0.8)
        # Pass D: the second line, without the rows the first one flags.
        second = outliers.line_from(one_row(filled.where(~flagged).agg(
            *outliers.line_aggs(dist_fixed, fare, "l2"))), "l2")

        for step, bounds, extra_params in [
                ("repair_passenger_count", pc_b, {"replacement": c["pc_median"]}),
                ("repair_mta_tax", tax_b, {"replacement": tax_median}),
                ("repair_tip_amount", tip_b, {}),
                ("repair_tolls_amount", toll_b, {"replacement": toll_mode}),
                ("repair_trip_distance", dist_b, {"replacement": dist_fill})]:
            self._record(step, {"n": bounds.n, "mean": bounds.mean, "std": bounds.std,
                                "lower": bounds.lower, "upper": bounds.upper, **extra_params})
        self._record("repair_fare_amount", {f"first_{k}": v for k, v in asdict(first).items()})
        self._record("repair_fare_amount", {f"second_{k}": v for k, v in asdict(second).items()})

        # Apply every repair in one projection over two broadcast lookups.
        joined = join_table(join_table(filled, extra_stats, extra_local, ["rate_type", "payment_type"]),
                            tip_means, tips_local, ["payment_type"])
        fixes = {
            "passenger_count": (F.when(outside(pc, pc_b), F.lit(c["pc_median"])).otherwise(pc)
                                if pc_b.active else pc),
            "mta_tax": (F.when(outside(tax, tax_b), F.lit(tax_median)).otherwise(tax)
                        if tax_b.active and tax_b.n >= 2 else tax),
            "extra": F.when(F.coalesce(outliers.group_outside(extra, 3), F.lit(False)),
                            F.col("__median")).otherwise(extra),
            "tip_amount": F.when(tip.isNull() | outside(tip, tip_b), F.col("__tip_mean")).otherwise(tip),
            "tolls_amount": (F.when((toll != F.lit(0.0)) & outside(toll, toll_b), F.lit(toll_mode))
                             .otherwise(toll) if toll_b.active else toll),
            "trip_distance": dist_fixed,
            "fare_amount": F.when(flagged, round_half_even(second.predict(dist_fixed), 2)).otherwise(fare),
        }
        repaired = joined.select([fixes[c].alias(c) if c in fixes else col(c) for c in base.columns])
        return clean.recompute_total(repaired, "total_amount", TOTAL_PARTS)

    def encoded(self) -> DataFrame:
        """Row key, bins, calendar features, flag codes, one-hot columns and
        location codes over the repaired stage (not stored on its own)."""
        # The row key is taken first, straight off the repaired stage's
        # files: partition index and position are then stable even if a
        # task is retried.
        df = self.repaired()
        df = df.select(F.monotonically_increasing_id().alias("trip_index"), *df.columns)
        ranges = encode.fit_ranges(df, ["trip_distance", "total_amount"])
        for column, labels in [("trip_distance", DISTANCE_BIN_LABELS), ("total_amount", TOTAL_BIN_LABELS)]:
            lo, hi = ranges[column]
            df = df.withColumn(f"{column}_range", encode.equal_width_bin(col(column), lo, hi, len(labels)))
            edges = encode.inner_edges(lo, hi, len(labels))
            self._record(f"bins_{column}", {"min": lo, "max": hi,
                                            **{f"edge_{i}": edge for i, edge in enumerate(edges, 1)}})
        df = df.withColumns({"week_number": iso_week(col(PICKUP)),
                             "date_range": iso_week_range(col(PICKUP))})
        df, _ = encode.map_encode(df, "store_and_fwd_flag", FLAG_CODES)
        for column, categories in ONE_HOT.items():
            df = encode.one_hot(df, column, categories)
        return encode.shared_label_encode(df, ["pu_location", "do_location"])

    def gazetteer_version(self) -> DataFrame:
        """The next gazetteer version, written beside the run; the version
        being read is never overwritten."""
        def compute() -> DataFrame:
            return enrich.grow_gazetteer(self.gazetteer, self.repaired(), self.candidates,
                                         ["pu_location", "do_location"])
        return self._stage("gazetteer", compute)

    def trips(self) -> DataFrame:
        """The final 45-column table (a unique row key plus the 44 cleaned
    columns)."""
        def compute() -> DataFrame:
            return enrich.geocode(self.encoded(), self.gazetteer_version(), {
                "pu_location": ("pu_latitude", "pu_longitude"),
                "do_location": ("do_latitude", "do_longitude")})
        return self._stage("trips", compute)

    def audit_lookup(self) -> DataFrame:
        """The 17-row audit table: constant fills, mode fills, bin labels
        and flag codes."""
        return audit_lookup_from(self.base(), getattr(self, "fitted_modes", None))

    def parameter_table(self) -> DataFrame:
        table = self.spark.createDataFrame(self.parameters, PARAMETER_SCHEMA)
        for groups in self.group_parameters:
            table = table.unionByName(groups)
        return table

    def run(self, stop_after: str | None = None, save_csv: bool = True) -> DataFrame:
        """Run (or resume) every stage up to ``stop_after`` and save the
        outputs; returns the last stage's table."""
        last = STAGES[-1] if stop_after is None else stop_after
        out = None
        for stage in STAGES[:STAGES.index(last) + 1]:
            out = getattr(self, stage)()
        if last == STAGES[-1] and save_csv:
            csv_dir = f"{self.run_dir}/csv"
            files.write_csv(out, f"{csv_dir}/trips", mode="overwrite")
            files.write_csv(self.audit_lookup(), f"{csv_dir}/audit_lookup", mode="overwrite")
        return out


def audit_lookup_from(base: DataFrame, fitted: dict | None = None) -> DataFrame:
    """Audit rows for the fills, bins and codes the cleaning applies; the
    modes are those of ``base`` (deduplicated, corrected, in the month),
    fitted here unless given."""
    if fitted is None:
        fitted = impute.modes(base, ["payment_type", "passenger_count", "store_and_fwd_flag"])

    def text(v) -> str | None:
        return None if v is None else str(v)

    rows = [("congestion_surcharge", "NaN", "0.0"), ("ehail_fee", "NaN", "0.0"),
            ("payment_type", "None", text(fitted["payment_type"])),
            ("passenger_count", "NaN", text(fitted["passenger_count"])),
            ("store_and_fwd_flag", "None", text(fitted["store_and_fwd_flag"]))]
    rows += [("trip_distance_range", label, str(i)) for i, label in enumerate(DISTANCE_BIN_LABELS)]
    rows += [("total_amount_range", label, str(i)) for i, label in enumerate(TOTAL_BIN_LABELS)]
    rows += [("store_and_fwd_flag", k, str(v)) for k, v in FLAG_CODES.items()]
    return base.sparkSession.createDataFrame(rows, AUDIT_LOOKUP_SCHEMA)


def save_audit_rows(spark: SparkSession, rows: list[tuple], target: str | None = None) -> None:
    """Save (column, original value, new value) records of one step as CSV,
    in a new folder unless ``target`` names one."""
    files.write_csv(spark.createDataFrame(rows, AUDIT_LOOKUP_SCHEMA), target or fresh_work_dir(spark, "audit_rows"))


def green_cleaning(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                   period: tuple[int, int] = DEFAULT_PERIOD) -> GreenCleaning:
    """Set up a cleaning run over the tables of ``base_dir``."""
    return GreenCleaning(
        spark=spark, raw=green_raw(spark, base_dir),
        gazetteer=read_table(spark, base_dir, "zone_coordinates"),
        candidates=read_table(spark, base_dir, "zone_candidates"),
        run_dir=run_dir or fresh_work_dir(spark, "green_clean"), period=period)


# ---------------------------------------------------------------- jobs

def green_clean_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw green trips end to end and save the table, its CSV
    copy, the audit lookup and the grown gazetteer."""
    return green_cleaning(spark, base_dir).run()


def green_clean_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run stopped after its first stage, then restarted: the restart
    reads the completed stage back and computes only the rest."""
    run_dir = fresh_work_dir(spark, "green_clean")
    green_cleaning(spark, base_dir, run_dir).run(stop_after="base")
    return green_cleaning(spark, base_dir, run_dir).run()


def audit_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit lookup of a cleaning run, also saved as CSV with a header."""
    cleaning = green_cleaning(spark, base_dir)
    lookup = cleaning.audit_lookup()
    files.write_csv(lookup, f"{cleaning.run_dir}/audit_lookup_csv")
    return lookup


def fit_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every statistic the cleaning fits, as (step, parameter, group, value,
    text value): modes, bounds, replacement values, both regression lines and bin edges,
    plus the per-group medians and inlier means; saved beside the run."""
    cleaning = green_cleaning(spark, base_dir)
    cleaning.run(save_csv=False)
    params = cleaning.parameter_table()
    params.write.mode("overwrite").parquet(f"{cleaning.run_dir}/parameters")
    return spark.read.parquet(f"{cleaning.run_dir}/parameters")
