"""Auction jobs over ``auction_rounds``: parsing text fields, least-squares and lasso price
models, and naive Bayes over price classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.bayes import accuracy, fit_bayes, predict_bayes
from quarry.operators.indexing import seeded_split
from quarry.operators.regression import fit_lasso, fit_least_squares, mean_squared_error, predict_linear
from quarry.session import checkpointed, output_dir, table

FEATURES = ["quota", "bidders", "warning_price"]
BAYES_FEATURES = ["quota", "bidders"]
LABEL = "lowest_price"
MONTH_PATTERN = r"^(\d+)年(\d+)$"
TIME_PATTERN = r"^(\d+):(\d+):(\d+)$"
CLOCK_PATTERN = r"^([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)$"
RANK_PATTERN = r"^第(\d+)$"


def rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "auction_rounds")


def parse_fields(df: DataFrame) -> DataFrame:
    """Add year, month_no, cutoff_mm_ss (minutes and seconds read as 'mm.ss') and rank."""
    def part(col, pattern, i):
        return F.regexp_extract(F.col(col), pattern, i).try_cast("int")

    mm_ss = F.when(F.col("cutoff_time").rlike(TIME_PATTERN),
                   F.concat(F.regexp_extract("cutoff_time", TIME_PATTERN, 2), F.lit("."),
                            F.regexp_extract("cutoff_time", TIME_PATTERN, 3)).try_cast("double"))
    return df.select("*", part("month", MONTH_PATTERN, 1).alias("year"), part("month", MONTH_PATTERN, 2).alias("month_no"),
                     mm_ss.alias("cutoff_mm_ss"), part("cutoff_rank", RANK_PATTERN, 1).alias("rank"))


def auction_field_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Numbers from the month, cutoff time and rank texts; rows whose month or rank does not
    parse are quarantined with their round_id and texts."""
    parsed = parse_fields(rounds(spark, tables_dir))
    ok = F.col("year").isNotNull() & F.col("month_no").between(1, 12) & F.col("rank").isNotNull()
    parsed = parsed.withColumn("_q_ok", F.coalesce(ok, F.lit(False))).transform(checkpointed)
    (parsed.where(~F.col("_q_ok")).select("round_id", "month", "cutoff_rank")
     .write.parquet(quarantine or output_dir(spark, "auction_quarantine")))
    return parsed.where("_q_ok").select("round_id", "year", "month_no", "cutoff_mm_ss", "rank")


AUCTION_FIELD_PARSE_SQL = r"""
SELECT round_id,
       TRY_CAST(regexp_extract(month, '^(\d+)年(\d+)$', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(month, '^(\d+)年(\d+)$', 2) AS INTEGER) AS month_no,
       CASE WHEN regexp_matches(cutoff_time, '^(\d+):(\d+):(\d+)$')
            THEN TRY_CAST(regexp_extract(cutoff_time, '^(\d+):(\d+):(\d+)$', 2) || '.' ||
                          regexp_extract(cutoff_time, '^(\d+):(\d+):(\d+)$', 3) AS DOUBLE) END AS cutoff_mm_ss,
       TRY_CAST(regexp_extract(cutoff_rank, '^第(\d+)$', 1) AS INTEGER) AS rank
FROM auction_rounds
"""


def training_rounds(df: DataFrame) -> DataFrame:
    """Rounds with quota, bidders, warning price and lowest price all present."""
    cond = F.lit(True)
    for c in FEATURES + [LABEL]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def auction_linear_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of lowest price on (quota, bidders, warning price), no intercept."""
    all_rounds = rounds(spark, tables_dir)
    train = training_rounds(all_rounds).transform(checkpointed)
    model = fit_least_squares(train, FEATURES, LABEL)
    stats = predict_linear(model, train, FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), mean_squared_error("prediction", LABEL).alias("mse")).first()
    total = all_rounds.count()
    w = [float(x) for x in model.coefficients.toArray()]
    return spark.createDataFrame([(stats["rows"], total - stats["rows"], *w, stats["mse"])],
                                 "rows long, skipped long, w_quota double, w_bidders double, "
                                 "w_warning_price double, mse double")


def auction_price_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted beside actual lowest price for every training round."""
    train = training_rounds(rounds(spark, tables_dir)).transform(checkpointed)
    model = fit_least_squares(train, FEATURES, LABEL)
    return predict_linear(model, train, FEATURES).select("round_id", LABEL, "prediction")


def auction_lasso_price(spark: SparkSession, tables_dir: str, penalty: float = 0.01) -> DataFrame:
    """L1-penalized fit of lowest price, penalty 0.01, no intercept, features unscaled."""
    train = training_rounds(rounds(spark, tables_dir)).transform(checkpointed)
    model = fit_lasso(train, FEATURES, LABEL, penalty)
    stats = predict_linear(model, train, FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), mean_squared_error("prediction", LABEL).alias("mse")).first()
    w = [float(x) for x in model.coefficients.toArray()]
    return spark.createDataFrame([(stats["rows"], *w, stats["mse"])],
                                 "rows long, w_quota double, w_bidders double, w_warning_price double, mse double")


def monthly_rounds(df: DataFrame) -> DataFrame:
    """One round for each site and month, the one with the largest round_id, with ``number``, which counts
    months through the years, and ``following``, the lowest price in the next calendar month if there was a round."""
    number = F.col("year").cast("long") * 12 + F.col("month_no") - 1
    counted = parse_fields(df).where("year is not null and month_no between 1 and 12").withColumn("number", number).groupBy("site", "number").agg(
        F.max_by(F.struct(*FEATURES, LABEL, "cutoff_time"), "round_id").alias("r")).select("site", "number", "r.*")
    by_month = Window.partitionBy("site").orderBy("number")
    following = F.when(F.lead("number").over(by_month) == F.col("number") + 1, F.lead(LABEL).over(by_month))
    return counted.withColumn("following", following)


def auction_next_round_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every site when to bid, and at what price, in the month after its latest complete round.

    One least-squares model for all sites predicts a month's lowest price from the round of the month
    before.  Without any two successive months to learn from, the price is null."""
    counted = monthly_rounds(rounds(spark, tables_dir)).transform(checkpointed)
    known = [*FEATURES, LABEL]
    complete = training_rounds(counted)
    pairs = complete.where("following is not null")
    latest = complete.groupBy("site").agg(F.max_by(F.struct("number", *known), "number").alias("r")).select("site", "r.*")
    if pairs.isEmpty():
        advised = latest.withColumn("price", F.lit(None).cast("double"))
    else:
        advised = predict_linear(fit_least_squares(pairs, known, "following"), latest, known, "price")
    clock = lambda i: F.regexp_extract("cutoff_time", CLOCK_PATTERN, i).try_cast("int")
    times = counted.groupBy("site").agg(F.avg(clock(1) * 3600 + clock(2) * 60 + clock(3)).alias("bid_second"))
    after = F.col("number") + 1
    month = F.concat(F.floor(after / 12).cast("string"), F.lit("年"), (F.pmod(after, F.lit(12)) + 1).cast("string"))
    return advised.join(times, "site").select("site", month.alias("month"), "price", "bid_second")


def auction_price_class_bayes(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Each distinct lowest price is a class predicted from (quota, bidders) by naive Bayes
    fitted on a seeded 70%; accuracy on the other 30%."""
    usable = (rounds(spark, tables_dir).where(F.col(LABEL).isNotNull())
              .select("round_id", F.col(LABEL).alias("label"),
                      F.array(*[F.col(c).cast("double") for c in BAYES_FEATURES]).alias("features")))
    split = seeded_split(usable, "round_id", (0.7, 0.3), seed).transform(checkpointed)
    train, test = split.where("in_train"), split.where("not in_train")
    acc = accuracy(predict_bayes(fit_bayes(train), test)).first()
    counts = split.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("classes"),
                       F.count_if("in_train").alias("train_rows")).first()
    return spark.createDataFrame(
        [(counts["rows"], counts["classes"], counts["train_rows"], acc["total"], acc["matched"], acc["accuracy"])],
        "rows long, classes long, train_rows long, test_rows long, matched long, accuracy double")


def quota_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of quota over all rounds (64-bit) and the round count."""
    return rounds(spark, tables_dir).agg(F.sum(F.col("quota").cast("long")).alias("quota_total"),
                                         F.count(F.lit(1)).alias("rounds"))


QUOTA_SUM_SQL = "SELECT CAST(sum(quota) AS BIGINT) AS quota_total, count(*) AS rounds FROM auction_rounds"

AUCTION_PRICE_CLASS_BAYES_SQL = r"""
WITH u AS (SELECT round_id, lowest_price AS label, [CAST(quota AS DOUBLE), CAST(bidders AS DOUBLE)] AS f,
                  ('0x' || substr(md5(CAST(round_id AS VARCHAR) || ':11'), 1, 8))::BIGINT / 4294967296.0 < 0.7 AS tr
           FROM auction_rounds WHERE lowest_price IS NOT NULL),
t AS (SELECT * FROM u WHERE tr),
n AS (SELECT label, count(*) AS n_c, sum(f[1]) AS s1, sum(f[2]) AS s2 FROM t GROUP BY label),
tot AS (SELECT count(*) AS big_n, count(DISTINCT label) AS c FROM t),
params AS (SELECT label, ln((n_c + 1) / (big_n + c)) AS lp, ln((s1 + 1) / (s1 + s2 + 2)) AS t1,
                  ln((s2 + 1) / (s1 + s2 + 2)) AS t2 FROM n, tot),
score AS (SELECT u.round_id, u.label AS y, p.label AS c, p.lp + u.f[1] * p.t1 + u.f[2] * p.t2 AS sc
          FROM u, params p WHERE NOT u.tr),
pred AS (SELECT round_id, any_value(y) AS y, arg_max(c, (sc, -c)) AS p FROM score GROUP BY round_id)
SELECT (SELECT count(*) FROM u) AS rows, (SELECT count(DISTINCT label) FROM u) AS classes,
       (SELECT count(*) FROM t) AS train_rows, count(*) AS test_rows, count(*) FILTER (WHERE p = y) AS matched,
       count(*) FILTER (WHERE p = y) / count(*) AS accuracy
FROM pred
"""
