"""What a product should cost by the words of its title, learned from offers.

The logarithm of the price is a sum of what each word of the title is worth.  The sum is fitted with
Huber loss, which gives grossly wrong prices little weight.  Offers are dealt into parts and one
model is fitted without each part, so an offer is judged by a model that has not seen its price.
The models are kept as Spark ML models.  Offers that come later are scored by the mean of all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import is_finite
from tianguis.session import stored

PARTS = 3
WORD_SLOTS = 1 << 14  # words share a slot only by chance


def usable_offers(offers: DataFrame) -> DataFrame:
    """``offer_id``, ``price_mxn``, ``part`` and the ``features`` of the title of every offer with a price and a title.

    Letters and digits are words of their own, so ``128GB`` equals ``128 GB``.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}]+|\p{Nd}+)")))
    rows = offers.filter(is_finite(F.col("price_mxn")) & (F.col("price_mxn") > 0)) \
        .select("offer_id", "price_mxn", F.pmod(F.xxhash64("offer_id"), F.lit(PARTS)).alias("part"), words.alias("words")) \
        .filter(F.size("words") > 0)
    slots = HashingTF(inputCol="words", outputCol="features", binary=True, numFeatures=WORD_SLOTS)
    return slots.transform(rows).drop("words")


def learn_prices(offers: DataFrame, root: str) -> None:
    """Fit one model without each part of ``offers`` (see ``usable_offers``) and save it below ``root``.

    A part that holds all offers leaves nothing to learn from, and has no model.
    """
    training = offers.select("part", "features", F.log("price_mxn").alias("label"))
    line = LinearRegression(loss="huber", regParam=0.001, maxIter=60, tol=1e-7)
    known = []
    for part in range(PARTS):
        others = training.filter(F.col("part") != part)
        if not others.isEmpty():
            line.fit(others).write().overwrite().save(f"{root}/part={part}")
            known.append((part,))
    offers.sparkSession.createDataFrame(known, "part int").write.parquet(f"{root}/parts")


def score_offers(offers: DataFrame, root: str, unseen: bool = True, factor: float = 3.0) -> DataFrame:
    """``offer_id, price_mxn, expected_price, ratio, is_anomaly`` by the models below ``root``.

    With ``unseen=False`` the offers are those that the models were fitted to, and each is judged by the
    one that has not seen it.  Without a model the expected price is null.
    """
    spark = offers.sparkSession
    scored, logs = offers, []
    for part in sorted(r["part"] for r in spark.read.schema("part int").parquet(f"{root}/parts").collect()):
        model = LinearRegressionModel.load(f"{root}/part={part}").setPredictionCol(f"log_{part}")
        scored = model.transform(scored)
        logs.append((part, F.col(f"log_{part}")))
    if not logs:
        log = F.lit(None).cast("double")
    elif unseen:
        log = reduce(lambda a, b: a + b, [value for _, value in logs]) / len(logs)
    else:
        log = F.coalesce(*[F.when(F.col("part") == part, value) for part, value in logs])
    expected = scored.select("offer_id", "price_mxn", F.exp(log).alias("expected_price"))
    ratio = F.col("price_mxn") / F.col("expected_price")
    return expected.withColumn("ratio", ratio).withColumn("is_anomaly", (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))


def expected_prices(offers: DataFrame, root: str, factor: float = 3.0) -> DataFrame:
    """Learn from ``offers``, keep the models at ``root`` and score the same offers."""
    rows = stored(usable_offers(offers), "offers")
    learn_prices(rows, root)
    return score_offers(rows, root, unseen=False, factor=factor)
