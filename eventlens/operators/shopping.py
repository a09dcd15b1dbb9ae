"""Shopping behaviour: visit sessions, products bought together, likelihood of a purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.clickstream import KEY
from eventlens.operators.relational import salted_join
from eventlens.session import cut_lineage

SESSION_GAP = 1_800     # seconds without a visit after which a new session begins
DAY = 86_400


def visit_sessions(visits: DataFrame, purchases: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each client's visits in sessions, with the purchases made during and shortly after them.

    Sessions are first formed within each UTC day and then joined across
    midnight, so a window holds one client's active seconds of a day, or the few
    sessions of their days, however busy the client is.
    """
    seconds = lambda rows: (rows.select("clientId", F.unix_seconds("date").alias("t")).groupBy("clientId", "t")
                            .agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.floor(F.col("t") / DAY)))

    def grouped(rows, keys, start, end):
        """Rows of ``keys`` merged where less than the gap lies between one's end and the next one's start."""
        order = Window.partitionBy(*keys).orderBy(start)
        begins = F.coalesce(F.col(start) - F.lag(end).over(order) > gap, F.lit(True)).cast("int")
        return (rows.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
                .groupBy(*keys, "number").agg(F.min(start).alias("a"), F.max(end).alias("b"), F.sum("n").alias("n"))
                .drop("number"))

    parts = grouped(seconds(visits), ["clientId", "day"], "t", "t")
    sessions = cut_lineage(grouped(parts, ["clientId"], "a", "b"))
    # A purchase meets only the sessions that touch its day; sessions lie further apart than the gap.
    touched = F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("b") + gap) / DAY)))
    bought = (seconds(purchases).withColumnRenamed("n", "m")
              .join(sessions.select("clientId", "a", "b", touched.alias("day")), ["clientId", "day"])
              .where(F.col("t").between(F.col("a"), F.col("b") + gap))
              .groupBy("clientId", "a").agg(F.sum("m").alias("m")))
    count = F.coalesce("m", F.lit(0))
    return sessions.join(bought, ["clientId", "a"], "left").select(
        "clientId", F.timestamp_seconds("a").alias("session_start"), F.timestamp_seconds("b").alias("session_end"),
        (F.col("b") - F.col("a")).alias("length_s"), F.col("n").alias("visits"), count.alias("purchases"),
        (count > 0).alias("converted"))


def bought_together(purchases: DataFrame, k: int = 10, rows_per_salt: int = 2_000) -> DataFrame:
    """For each product the ``k`` others that most of its buyers also bought, ties by name.

    A client's products are paired once each way round, and pairs are counted
    before they are shuffled; clients with very many products are dealt over
    several tasks.
    """
    bought = cut_lineage(purchases.select(*KEY).distinct())
    pairs = salted_join(bought, bought, ["clientId"], cond=F.col("_l.productId") < F.col("_r.productId"),
                        rows_per_salt=rows_per_salt)
    common = (pairs.groupBy(F.col("_l.productId").alias("a"), F.col("_r.productId").alias("b"))
              .agg(F.count(F.lit(1)).alias("common_clients")))
    way = lambda product, partner: F.struct(F.col(product).alias("productId"), F.col(partner).alias("partner"))
    both = common.select("common_clients", F.inline(F.array(way("a", "b"), way("b", "a"))))
    best = Window.partitionBy("productId").orderBy(F.col("common_clients").desc(), "partner")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("productId", "rank", "partner", "common_clients"))


def _history(activity: DataFrame, until: int) -> DataFrame:
    """What is known at second ``until`` of each client and product visited before it."""
    age = (F.lit(until) - F.col("t")) / DAY
    visit, recent = F.col("is_visit"), lambda days: F.count_if(F.col("is_visit") & (age <= days))
    rows = activity.where(F.col("t") < until)
    facts = lambda keys, mark: rows.groupBy(*keys).agg(
        F.count_if(visit).alias(f"{mark}_visits"), F.count_if(~visit).alias(f"{mark}_purchases"),
        F.coalesce(F.min(F.when(visit, age)), F.lit(1e4)).alias(f"{mark}_visit_age"),
        F.coalesce(F.min(F.when(~visit, age)), F.lit(1e4)).alias(f"{mark}_purchase_age"),
        recent(7).alias(f"{mark}_week"), recent(30).alias(f"{mark}_month"))
    return (facts(KEY, "pair").where("pair_visits > 0")
            .join(facts(["clientId"], "client"), "clientId").join(facts(["productId"], "product"), "productId"))


def purchase_propensity(visits: DataFrame, purchases: DataFrame, cutoff: int, horizon_days: int = 60) -> DataFrame:
    """How likely each client is to buy each product they visited before ``cutoff`` (epoch seconds).

    A logistic regression learns from the days before the cutoff: what was known
    ``horizon_days`` earlier against what was bought since.  Nothing from the
    cutoff on enters a score; ``bought`` says what did happen.  Without earlier
    purchases to learn from, every score is 0.
    """
    rows = lambda df, is_visit: df.select(*KEY, F.unix_seconds("date").alias("t"), F.lit(is_visit).alias("is_visit"))
    activity = cut_lineage(rows(visits, True).union(rows(purchases, False)))
    start = cutoff - horizon_days * DAY

    def labelled(since, until):
        later = activity.where(~F.col("is_visit") & (F.col("t") >= since))
        later = later if until is None else later.where(F.col("t") < until)
        return (_history(activity, since).join(later.select(*KEY, F.lit(True).alias("bought")).distinct(), KEY, "left")
                .withColumn("bought", F.coalesce("bought", F.lit(False))))

    known, now = cut_lineage(labelled(start, cutoff)), labelled(cutoff, None)
    if known.where("bought").isEmpty() or known.where("not bought").isEmpty():
        return now.select(*KEY, F.lit(0.0).alias("score"), "bought")
    names = [c for c in known.columns if c not in (*KEY, "bought")]
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    prepared = lambda df: vectors.transform(df.select(
        *KEY, "bought", F.col("bought").cast("double").alias("label"), *[F.log1p(F.col(n)).alias(n) for n in names]))
    model = LogisticRegression(regParam=1e-3, maxIter=30).fit(prepared(known))
    return model.transform(prepared(now)).select(*KEY, vector_to_array("probability")[1].alias("score"), "bought")
