"""Listing cleaning: typing, encoding, snapshot merging and quality reports.

Every step is a projection over the raw export rows (no shuffle) until the
snapshot merge, which shuffles once on the listing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import schemas as S
from hostlens.functions import parsing as P
from hostlens.operators.lookup import lookup
from hostlens.operators.relational import drop_incomplete, latest_per_key
from hostlens.sources.tables import table


def with_city(df: DataFrame, cities: DataFrame, out: str = "city") -> DataFrame:
    """Tag rows with the clean city name of the region in ``source_file`` (its first segment)."""
    return lookup(df, P.path_segment("source_file", 0), cities, "region", "city", out)


def snapshot_date(col="source_file"):
    """The snapshot date written as the second segment of an export path."""
    return F.expr(P.strict_date_sql(P.path_segment_sql(f"`{col}`", 1)))


def number_fields() -> dict:
    """SQL of the typed numeric listing fields, keyed by output column."""
    out = {c: P.parse_int_sql(f"`{c}`") for c in S.INT_COLUMNS}
    out.update({c: P.parse_double_sql(f"`{c}`") for c in S.DOUBLE_COLUMNS})
    out["review_scores_rating"] = P.rescale_sql(P.parse_int_sql("`review_scores_rating`"))
    return out


def money_fields() -> dict:
    return {c: P.parse_money_sql(f"`{c}`", d) for c, d in S.MONEY_FALLBACKS.items()}


def encoded_fields() -> dict:
    out = {
        "host_response_rate": P.parse_percent_sql("`host_response_rate`"),
        "host_verifications": P.count_items_sql("`host_verifications`"),
        "amenities": P.keyword_score_sql("`amenities`"),
        "cancellation_policy": P.encode_ordinal_sql("`cancellation_policy`"),
    }
    out.update({c: P.encode_flag_sql(f"`{c}`") for c in S.FLAG_COLUMNS})
    return out


def _project(df: DataFrame, keep, fields: dict, order) -> DataFrame:
    return df.selectExpr(*keep, *[f"{fields[c]} AS `{c}`" for c in order])


def parse_listing_numbers(raw: DataFrame) -> DataFrame:
    """Numeric text fields read as int and double; bad text gives NULL."""
    return _project(raw, ["id", "source_file"], number_fields(),
                    S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["review_scores_rating"])


def parse_listing_money(raw: DataFrame) -> DataFrame:
    """Money text parsed to decimal(12,2) with the cleaning fallbacks."""
    return _project(raw, ["id", "source_file"], money_fields(), list(S.MONEY_FALLBACKS))


def encode_listing_attributes(raw: DataFrame) -> DataFrame:
    """Response rate, verification and amenity counts, policy code and t/f flags as numbers."""
    order = ["host_response_rate", "host_verifications", "amenities", "cancellation_policy"] + S.FLAG_COLUMNS
    return _project(raw, ["id", "source_file"], encoded_fields(), order)


def typed_listings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """The 39 clean columns of every raw row (NULLs kept), plus ``source_file``."""
    fields = _clean_fields()
    tagged = with_city(raw, cities, "__city")
    return tagged.selectExpr(
        *[f"CAST({fields[c]} AS {S.CLEAN_LISTINGS_SCHEMA[c].dataType.simpleString()}) AS `{c}`"
          for c in S.CLEAN_LISTING_COLUMNS],
        "source_file",
    )


def clean_listings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed, encoded listings; rows with any NULL (or NaN) clean column are dropped. No shuffle."""
    return drop_incomplete(typed_listings(raw, cities), S.CLEAN_LISTING_COLUMNS).select(*S.CLEAN_LISTING_COLUMNS)


def upsert_listings(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge clean snapshot rows into a current table keyed by id; the later snapshot wins.

    Both inputs carry the clean columns plus ``snapshot_date`` and ``source_file``.
    Within one date the greater ``source_file`` wins. Merging exports one at a
    time in any order equals merging them at once.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_key(rows, ["id"], [F.col("snapshot_date").desc_nulls_last(), F.col("source_file").desc()])


def clean_snapshots(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Clean rows with their snapshot date and source file, ready for ``upsert_listings``."""
    typed = drop_incomplete(typed_listings(raw, cities), S.CLEAN_LISTING_COLUMNS)
    return typed.withColumn("snapshot_date", snapshot_date())


def current_listings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per listing id: its clean row from the latest snapshot, with ``snapshot_date``."""
    merged = upsert_listings(None, clean_snapshots(raw, cities))
    return merged.select(*S.CLEAN_LISTING_COLUMNS, "snapshot_date")


def listings_quarantine(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops, naming the first clean column that came out NULL."""
    typed = typed_listings(raw, cities)

    def bad(c):
        col = F.col(c)
        dt = S.CLEAN_LISTINGS_SCHEMA[c].dataType.typeName()
        return (col.isNull() | F.isnan(col)) if dt == "double" else col.isNull()

    first_bad = F.coalesce(*[F.when(bad(c), F.lit(c)) for c in S.CLEAN_LISTING_COLUMNS])
    return typed.select("id", "source_file", first_bad.alias("column")).where(F.col("column").isNotNull())


def _clean_fields() -> dict:
    fields = {"id": "CAST(`id` AS BIGINT)", "name": "`name`", "host_id": "CAST(`host_id` AS BIGINT)",
              "room_type": "`room_type`", "city": "`__city`"}
    fields.update(number_fields())
    fields.update(money_fields())
    fields.update(encoded_fields())
    return fields


def listing_parse_audit(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and clean column: rows, NULL values and fallbacks taken, in one aggregation."""
    fields = _clean_fields()
    fell_back = {c: P.money_fell_back_sql(f"`{c}`") for c in S.MONEY_FALLBACKS}
    fell_back["host_response_rate"] = P.percent_fell_back_sql("`host_response_rate`")
    aggs = ["count(1) AS `rows`"]
    for c in S.CLEAN_LISTING_COLUMNS:
        v = fields[c]
        is_null = f"({v}) IS NULL"
        if S.CLEAN_LISTINGS_SCHEMA[c].dataType.typeName() == "double":
            is_null = f"({is_null} OR isnan({v}))"
        aggs.append(f"CAST(sum(CAST({is_null} AS BIGINT)) AS BIGINT) AS `n__{c}`")
        fb = f"CAST({fell_back[c]} AS BIGINT)" if c in fell_back else "CAST(0 AS BIGINT)"
        aggs.append(f"CAST(sum({fb}) AS BIGINT) AS `f__{c}`")
    wide = with_city(raw, cities, "__city").groupBy(F.col("__city").alias("city")).agg(*[F.expr(a) for a in aggs])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("nulls"), F.col(f"f__{c}").alias("fallbacks"))
        for c in S.CLEAN_LISTING_COLUMNS
    ])).alias("s")
    return wide.select("city", "rows", stacked).select(
        "city", F.col("s.column").alias("column"), F.col("rows").cast("bigint"),
        F.col("s.nulls").cast("bigint").alias("nulls"), F.col("s.fallbacks").cast("bigint").alias("fallbacks"),
    )


def listing_snapshot_changes(raw: DataFrame) -> DataFrame:
    """Price changes between consecutive snapshot dates of each listing."""
    from pyspark.sql import Window

    snaps = raw.selectExpr(
        "id", "source_file", f"{P.strict_date_sql(P.path_segment_sql('source_file', 1))} AS snapshot_date",
        f"{P.parse_money_sql('`price`', 0)} AS price",
    ).where(F.col("snapshot_date").isNotNull())
    per_date = latest_per_key(snaps, ["id", "snapshot_date"], [F.col("source_file").desc()])
    w = Window.partitionBy("id").orderBy("snapshot_date")
    return (
        per_date.select(
            "id",
            F.lag("snapshot_date").over(w).alias("from_date"),
            F.col("snapshot_date").alias("to_date"),
            F.lag("price").over(w).alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .where(F.col("from_date").isNotNull() & (F.col("old_price") != F.col("new_price")))
    )


def union_city_exports(frames) -> DataFrame:
    """Stack per-city export frames by column name, aligned to the first frame."""
    from hostlens.operators.relational import union_aligned

    return union_aligned(frames)


# ---- jobs -----------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "raw_listings"), table(spark, data_dir, "cities")


def parse_listing_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listing_numbers(table(spark, data_dir, "raw_listings"))


def parse_listing_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listing_money(table(spark, data_dir, "raw_listings"))


def encode_listing_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_listing_attributes(table(spark, data_dir, "raw_listings"))


def listings_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped rows to a quarantine table and return it."""
    from hostlens.sources.tables import run_folder

    out = run_folder(spark, "listings_quarantine")
    listings_quarantine(*_inputs(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def listing_parse_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_parse_audit(*_inputs(spark, data_dir))


def listing_snapshot_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_snapshot_changes(table(spark, data_dir, "raw_listings"))
