"""Search-exposure operators: valid impressions, keyword/product statistics,
per-keyword ranking and the reports built on them.

Scale notes
-----------
* Filters are plain comparisons on scanned columns, so the parquet reader gets
  them as pushed filters and only the projected columns are decoded.
* Every aggregation runs partial (map-side) first, so a keyword holding a third
  of the log is reduced to one row per product before any shuffle.
* Keyword totals are a second, tiny aggregation joined back; AQE turns that
  join into a broadcast at run time once it has measured the totals.
* Top-k ranking is ``rank() <= k`` over a window, which Spark plans as a
  ``WindowGroupLimit`` applied both before and after the shuffle: a hot
  keyword ships at most ``k`` (plus ties) rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import cheat_flag, exposure_share, normalize_query, rank_change

# Attribute columns of the product snapshot attached to a ranking row, in
# output order.
ATTRIBUTE_COLUMNS = [
    "shop_id",
    "major_supp_brevity_code",
    "item_name",
    "brand_code",
    "brand_name_full",
    "item_first_cate_name",
    "item_second_cate_name",
    "item_third_cate_name",
]

RANKING_COLUMNS = [
    "query", "sku", "shop_id", "major_supp_brevity_code", "item_name", "square_pic_path",
    "brand_code", "brand_name_full", "item_first_cate_name", "item_second_cate_name",
    "item_third_cate_name", "query_sku_rank", "rank_change", "before_rank", "dt",
]

VALID_COLUMNS = ["dt", "pvid", "request_time", "key_word", "sku", "index"]


def valid_exposure_condition() -> F.Column:
    """Predicate of an impression that counts.

    App client, organic source, neither fraud flag raised, really seen,
    non-empty keyword, not sorted by price. Every comparison is exact and a
    NULL anywhere (including a missing map key) evaluates to NULL, which drops
    the row.
    """
    return (
        (F.col("dim_type") == "app")
        & (F.col("source") == 0)
        & (cheat_flag("cheat_tag", "L1") == 0)
        & (cheat_flag("cheat_tag", "L2_pv_logid") == 0)
        & (F.col("key_word") != "")
        & (F.col("true_expo") == 1)
        & (F.col("sort_type") != "sort_dredisprice")
    )


def valid_exposures(log: DataFrame) -> DataFrame:
    """Impressions that count, repeats kept, filed under their ``dt``."""
    return log.where(valid_exposure_condition()).select(*VALID_COLUMNS)


def keyword_totals(stats: DataFrame, count_col: str = "expo_cnt", out: str = "query_expo") -> DataFrame:
    return stats.groupBy("dt", "query").agg(F.sum(count_col).alias(out))


def _keyword_totals_sharing_scan(stats: DataFrame) -> DataFrame:
    """Keyword totals over ``stats`` that keep every column of ``stats`` in
    use, so the optimizer cannot prune the totals branch into a different
    plan: both branches then share one scan and one shuffle of the log
    (``ReusedExchange``). The extra term is always 0 (a mean position
    times 0, or 0 when there is none)."""
    zero = F.coalesce(F.col("sku_avg_index") * 0, F.lit(0.0)).cast("long")
    return stats.groupBy("dt", "query").agg(F.sum(F.col("expo_cnt") + zero).alias("query_expo"))


def exposure_stats(valid: DataFrame) -> DataFrame:
    """Per (dt, lower-cased keyword, product): count, mean position and the
    keyword's total valid impressions, taken before any threshold."""
    stats = (
        valid.groupBy("dt", normalize_query("key_word").alias("query"), "sku")
        .agg(F.count(F.lit(1)).alias("expo_cnt"), F.avg("index").alias("sku_avg_index"))
    )
    return stats.join(_keyword_totals_sharing_scan(stats), ["dt", "query"]).select(
        "dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_expo"
    )


def rank_order(count_col: str = "expo_cnt", avg_col: str = "sku_avg_index") -> list:
    """More impressions first, then the better (smaller) mean position; a
    NULL mean position sorts first."""
    return [F.col(count_col).desc(), F.col(avg_col).asc_nulls_first()]


def min_support(stats: DataFrame, min_cnt: int = 1, min_query: int | None = 1000) -> DataFrame:
    """Keep products seen more than ``min_cnt`` times under keywords with
    more than ``min_query`` impressions (both strict); ``None`` skips the
    keyword floor."""
    cond = F.col("expo_cnt") > min_cnt
    if min_query is not None:
        cond = cond & (F.col("query_expo") > min_query)
    return stats.where(cond)


def rank_skus(stats: DataFrame, out: str = "query_sku_rank", k: int | None = None) -> DataFrame:
    """Rank products within each (dt, keyword); ties share a rank and leave
    gaps. With ``k`` only ranks up to ``k`` are kept, ties at the cut included."""
    w = Window.partitionBy("dt", "query").orderBy(*rank_order())
    ranked = stats.withColumn(out, F.rank().over(w))
    if k is not None:
        ranked = ranked.where(F.col(out) <= k)
    return ranked


def keyword_sku_rank(stats: DataFrame, min_query: int = 1000, k: int = 500) -> DataFrame:
    """Top-``k`` products of every busy keyword of every day, ties kept."""
    return (
        rank_skus(min_support(stats, 1, min_query), k=k)
        .select("dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_sku_rank")
    )


def rank_all_skus(stats: DataFrame, out: str) -> DataFrame:
    """``rank_skus`` without a cut, for keywords with any number of products.

    Products that tie share a rank, so only the distinct (count, mean
    position) pairs of a keyword are put in order, each with its number of
    products; a keyword's long tail has few of them. Grouping by the keyword's
    total as well changes no group, but lets both branches share one log scan.
    """
    mean = F.coalesce("sku_avg_index", F.lit(float("-inf")))  # a NULL mean position sorts first
    stats = stats.withColumn("_mean", mean)
    place = ["dt", "query", "expo_cnt", "_mean"]
    order = Window.partitionBy("dt", "query").orderBy(F.col("expo_cnt").desc(), F.col("_mean"))
    ahead = F.sum("_tied").over(order) - F.col("_tied")
    ranks = stats.groupBy(*place, "query_expo").agg(F.count("*").alias("_tied")).select(*place, (ahead + 1).cast("int").alias(out))
    return stats.join(ranks, place).drop("_mean")


def share_report(stats: DataFrame) -> DataFrame:
    """Share report rows: every (keyword, product) seen more than once, with
    its share of all the keyword's valid impressions and its rank."""
    kept = min_support(stats, 1, None)
    return rank_all_skus(kept, "query_rank").select(
        "query",
        "sku",
        "expo_cnt",
        "sku_avg_index",
        exposure_share("expo_cnt", "query_expo").alias("query_expo_ratio"),
        "query_rank",
        "dt",
    )


def first_exposure_per_view(valid: DataFrame) -> DataFrame:
    """First valid impression of each product within each page view.

    Earliest ``request_time`` wins (NULL last), then the smallest position
    (NULL last); remaining ties take the smallest ``dt`` and keyword so reruns
    agree. ``min_by`` is an ordinary aggregate with a partial phase, so a page
    view with many repeats never gathers in one task.
    """
    order = F.struct(
        F.col("request_time").isNull(), F.col("request_time"), F.col("index").isNull(), F.col("index"),
        F.col("dt"), F.col("key_word"),
    )
    row = F.struct("dt", "request_time", "key_word", "index")
    return (
        valid.groupBy("pvid", "sku")
        .agg(F.min_by(row, order).alias("r"))
        .select("pvid", "sku", "r.dt", "r.request_time", "r.key_word", "r.index")
    )


def valid_sku_attributes(sku_dim: DataFrame) -> DataFrame:
    """Distinct attribute rows of valid products per day; a product with two
    different rows on a day keeps both."""
    return (
        sku_dim.where(F.col("sku_valid_flag") == 1)
        .select("dt", "item_sku_id", *ATTRIBUTE_COLUMNS)
        .distinct()
    )


def valid_sku_pictures(sku_image: DataFrame) -> DataFrame:
    """Picture rows of valid products, repeats kept."""
    return sku_image.where(F.col("sku_valid_flag") == 1).select("dt", "item_sku_id", "square_pic_path")


def previous_ranks(history: DataFrame) -> DataFrame:
    """One rank per (query, sku) of an earlier ranking partition.

    The stored ranking repeats a (query, sku) once per attribute or picture
    row; those copies carry the same rank, so they are collapsed before the
    join instead of multiplying the new day's rows.
    """
    return history.groupBy("query", "sku").agg(F.min("query_sku_rank").alias("before_rank"))


def join_before(ranks: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``before_rank`` of the same keys and product; the null product is one like any other."""
    same = F.col("r.sku").eqNullSafe(F.col("b.sku"))
    for key in keys:
        same = same & (F.col(f"r.{key}") == F.col(f"b.{key}"))
    return ranks.alias("r").join(before.alias("b"), same, "left").select("r.*", "b.before_rank")


def attach_ranking_details(
    ranked: DataFrame, attributes: DataFrame, pictures: DataFrame, before: DataFrame, dt: str
) -> DataFrame:
    """Left-join attributes, pictures and the previous rank to the ranked
    rows of one day and project the ranking table's columns."""
    attrs = attributes.drop("dt").withColumnRenamed("item_sku_id", "sku")
    pics = pictures.drop("dt").withColumnRenamed("item_sku_id", "sku")
    ranks = join_before(ranked.select("query", "sku", "query_sku_rank"), before, ["query"])
    joined = ranks.join(attrs, "sku", "left").join(pics, "sku", "left")
    return joined.select(
        "query", "sku", *ATTRIBUTE_COLUMNS[:3], "square_pic_path", *ATTRIBUTE_COLUMNS[3:],
        F.col("query_sku_rank").cast("int"),
        rank_change("before_rank", "query_sku_rank").cast("int").alias("rank_change"),
        F.col("before_rank").cast("int"),
        F.lit(dt).alias("dt"),
    )


def keyword_daily_volume(valid: DataFrame, min_query: int = 1000) -> DataFrame:
    """Per day and keyword: impressions, distinct products and page views."""
    return (
        valid.groupBy("dt", normalize_query("key_word").alias("query"))
        .agg(
            F.count(F.lit(1)).alias("query_expo"),
            F.count_distinct("sku").alias("sku_cnt"),
            F.count_distinct("pvid").alias("pv_cnt"),
        )
        .withColumn("eligible", F.col("query_expo") > min_query)
    )


def keyword_reach_approx(valid: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Per day and keyword: exact impressions and sketch-estimated distinct
    products and page views.

    Theta sketches are exact below their nominal size (4096 entries by
    default) and estimate with about 1.6% relative error above it, in a
    fixed amount of memory per group whatever the group's size.
    """
    return (
        valid.groupBy("dt", normalize_query("key_word").alias("query"))
        .agg(
            F.count(F.lit(1)).alias("expo_cnt"),
            F.theta_sketch_agg("sku", lg_nom_entries).alias("sku_sketch"),
            F.theta_sketch_agg("pvid", lg_nom_entries).alias("pv_sketch"),
        )
        .select(
            "dt",
            "query",
            "expo_cnt",
            F.theta_sketch_estimate("sku_sketch").alias("approx_sku_cnt"),
            F.theta_sketch_estimate("pv_sketch").alias("approx_pv_cnt"),
        )
    )


def keyword_variants(valid: DataFrame) -> DataFrame:
    """Raw spellings that fold into a keyword which has at least two of them."""
    spellings = valid.groupBy("dt", "key_word").agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("query", normalize_query("key_word"))
    w = Window.partitionBy("dt", "query")
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(w))
        .where(F.col("spellings") >= 2)
        .select("dt", "key_word", "query", "rows")
    )


def sku_attribute_conflicts(sku_dim: DataFrame) -> DataFrame:
    """Products with more than one distinct valid attribute row on a day."""
    valid = sku_dim.where(F.col("sku_valid_flag") == 1)
    raw = valid.groupBy("dt", "item_sku_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    variants = (
        valid_sku_attributes(sku_dim)
        .groupBy("dt", "item_sku_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return variants.join(raw, ["dt", "item_sku_id"]).select("dt", "item_sku_id", "variants", "raw_rows")


def sku_day_attribute(sku_dim: DataFrame, column: str) -> DataFrame:
    """One value of ``column`` per (dt, product) among valid rows, the
    smallest when the rows disagree."""
    return (
        sku_dim.where(F.col("sku_valid_flag") == 1)
        .groupBy("dt", "item_sku_id")
        .agg(F.min(column).alias(column))
    )


def brand_exposure_share(stats: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per day and keyword, each brand's share of the keyword's impressions."""
    brands = sku_day_attribute(sku_dim, "brand_code").withColumnRenamed("item_sku_id", "sku")
    joined = stats.join(brands, ["dt", "sku"], "left")
    return (
        joined.groupBy("dt", "query", "brand_code")
        .agg(
            F.sum("expo_cnt").alias("brand_expo"),
            F.max("query_expo").alias("query_expo"),
            F.count(F.lit(1)).alias("sku_cnt"),
        )
        .select(
            "dt", "query", "brand_code", "brand_expo",
            exposure_share("brand_expo", "query_expo").alias("brand_share"),
            "sku_cnt",
        )
    )


def category_exposure_share(valid: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per day, valid impressions per first-level category and their share.

    Impressions are first reduced to one row per (dt, product), so the join
    to the product snapshot sees products, not impressions.
    """
    per_sku = valid.groupBy("dt", "sku").agg(F.count(F.lit(1)).alias("cnt"))
    cats = sku_day_attribute(sku_dim, "item_first_cate_name").withColumnRenamed("item_sku_id", "sku")
    per_cat = (
        per_sku.join(cats, ["dt", "sku"], "left")
        .groupBy("dt", "item_first_cate_name")
        .agg(F.sum("cnt").alias("expo_cnt"), F.count("sku").alias("sku_cnt"))
    )
    day_total = per_sku.groupBy("dt").agg(F.sum("cnt").alias("day_cnt"))
    return per_cat.join(day_total, "dt").select(
        "dt", "item_first_cate_name", "expo_cnt",
        exposure_share("expo_cnt", "day_cnt").alias("share"),
        "sku_cnt",
    )


def sku_exposure_daily(stats: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per day and product: impressions over all keywords, the keywords it
    appeared under, and how it ranked."""
    seen = stats.groupBy("dt", "sku").agg(
        F.sum("expo_cnt").alias("expo_cnt"), F.count(F.lit(1)).alias("query_cnt")
    )
    ranked = ranks.groupBy("dt", "sku").agg(
        F.count(F.lit(1)).alias("ranked_query_cnt"), F.min("query_sku_rank").alias("best_rank")
    )
    cond = (seen["dt"] == ranked["dt"]) & seen["sku"].eqNullSafe(ranked["sku"])
    return seen.join(ranked, cond, "left").select(
        seen["dt"], seen["sku"], "expo_cnt", "query_cnt",
        F.coalesce("ranked_query_cnt", F.lit(0)).alias("ranked_query_cnt"),
        F.col("best_rank").cast("int"),
    )


def rank_change_between_days(ranks: DataFrame) -> DataFrame:
    """Each day's ranks against the previous calendar day's ranks."""
    prev = ranks.select(
        F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd").alias("dt"),
        "query",
        "sku",
        F.col("query_sku_rank").alias("before_rank"),
    )
    return (
        join_before(ranks, prev, ["dt", "query"])
        .select(
            "dt", "query", "sku",
            F.col("query_sku_rank").cast("int"),
            F.col("before_rank").cast("int"),
            rank_change("before_rank", "query_sku_rank").cast("int").alias("rank_change"),
        )
    )


def ranking_dropouts(stats: DataFrame, ranks: DataFrame, days: DataFrame, min_query: int) -> DataFrame:
    """Products ranked the day before but not today, and why.

    ``days`` holds every day of the log (``dt``); a day counts only if the one
    before it is there too. The reason is the first that holds: the keyword is
    at or below its floor, the product was not shown, shown once, or outranked.
    """
    next_day = F.date_format(F.date_add(F.try_to_date("dt", "yyyy-MM-dd"), 1), "yyyy-MM-dd")
    before = ranks.select(next_day.alias("dt"), "query", "sku", F.col("query_sku_rank").cast("int").alias("before_rank"))
    before = before.join(F.broadcast(days.select("dt").distinct()), "dt")

    def same(other: DataFrame):
        return (before["dt"] == other["dt"]) & (before["query"] == other["query"]) & before["sku"].eqNullSafe(other["sku"])

    today = stats.select("dt", "query", "sku", "expo_cnt")
    gone = before.join(ranks, same(ranks), "left_anti").join(today, same(today), "left").select(
        before["dt"], before["query"], before["sku"], "before_rank", F.coalesce("expo_cnt", F.lit(0)).alias("expo_cnt"))
    gone = gone.join(stats.select("dt", "query", "query_expo").distinct(), ["dt", "query"], "left").withColumn(
        "query_expo", F.coalesce("query_expo", F.lit(0)))
    reason = (
        F.when(F.col("query_expo") <= min_query, "keyword_below_floor").when(F.col("expo_cnt") == 0, "not_shown")
        .when(F.col("expo_cnt") == 1, "shown_once").otherwise("outranked"))
    return gone.select("dt", "query", "sku", "before_rank", "expo_cnt", "query_expo", reason.alias("reason"))


def ranking_history_summary(ranks: DataFrame) -> DataFrame:
    """How each (keyword, product) fared across all ranked days."""
    return ranks.groupBy("query", "sku").agg(
        F.count(F.lit(1)).alias("days_ranked"),
        F.min("query_sku_rank").cast("int").alias("best_rank"),
        F.max("query_sku_rank").cast("int").alias("worst_rank"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max_by("query_sku_rank", "dt").cast("int").alias("last_rank"),
    )


def search_log_quality(log: DataFrame) -> DataFrame:
    """Per log day: rows, valid rows, repeats, late rows and rows lacking
    fields."""
    flags = log.select(
        "dt",
        valid_exposure_condition().alias("valid"),
        (F.col("request_time").isNotNull() & (F.to_date("request_time") != F.to_date("dt"))).alias("late"),
        (F.col("key_word").isNull() | F.col("sku").isNull()).alias("null_key"),
        (
            F.col("cheat_tag").isNull()
            | ~F.map_contains_key("cheat_tag", F.lit("L1"))
            | ~F.map_contains_key("cheat_tag", F.lit("L2_pv_logid"))
        ).alias("bad_flag"),
    )
    per_day = flags.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce("valid", F.lit(False))).alias("valid_rows"),
        F.count_if("late").alias("late_rows"),
        F.count_if("null_key").alias("null_key_rows"),
        F.count_if("bad_flag").alias("bad_flag_rows"),
    )
    # Rows are told apart by 128 bits of hashes, so that the shuffle needn't carry them
    # whole: among a billion rows, two different ones agree with a probability of 1e-21.
    # A hash passes over nulls, and a map has to be hashed as its sorted entries.
    cols = [F.col(c) for c in log.columns if c != "cheat_tag"] + [F.array_sort(F.map_entries("cheat_tag"))]
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    distinct_rows = (
        log.select("dt", *[F.xxhash64(F.lit(seed), missing, *cols).alias(f"hash{seed}") for seed in (0, 1)])
        .distinct()
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return per_day.join(distinct_rows, "dt").select(
        "dt", "rows", "valid_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "late_rows", "null_key_rows", "bad_flag_rows",
    )


def keyword_volume_series(valid: DataFrame, log_days: list[str], min_total: int = 1000) -> DataFrame:
    """Daily impression counts of busy keywords as metric series, zero-filled
    over every day of the log (``log_days``, one entry per log day)."""
    per_day = valid.groupBy(normalize_query("key_word").alias("query"), "dt").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    busy = per_day.groupBy("query").agg(F.sum("cnt").alias("total")).where(F.col("total") > min_total)
    # One row per busy keyword and log day: the day list is a literal array
    # exploded per keyword, so no join is needed to build the grid.
    days = F.array(*[F.lit(d) for d in sorted(set(log_days))])
    grid = busy.select("query", F.explode(days).alias("dt"))
    return (
        grid.join(per_day, ["query", "dt"], "left")
        .select(
            F.concat(F.lit("kw:"), F.col("query")).alias("series_id"),
            F.to_timestamp_ntz(F.col("dt"), F.lit("yyyy-MM-dd")).alias("ds"),
            F.coalesce(F.col("cnt").cast("double"), F.lit(0.0)).alias("y"),
        )
    )
