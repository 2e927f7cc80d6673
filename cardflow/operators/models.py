"""Learned and statistical views of the transactions: category classifier,
monthly spend forecast and per-transaction anomaly scores.

All three are Spark plans: the classifier is a Spark ML pipeline (word
tokens of the key and descriptions, hashed term counts, multinomial Naive
Bayes); the forecast uses SQL regression aggregates; the anomaly scores use
mergeable quantile sketches per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import CATEGORIES, MERCHANT_COLUMNS
from ..session import checkpointed
from .joins import small_side

HASH_FEATURES = 1 << 18
# A word of the key counts as often as this many other words: towns and receipt numbers say little about a category.
KEY_WORD_WEIGHT = 10


def _key_tokens(transactions: DataFrame) -> DataFrame:
    """``merchant_key, tokens``: words of the key, its last word, all words of its descriptions, its rates and amounts.

    The last word of a key ("Foods", "Hotel", "Apartments") carries most of
    the category signal, so it is a feature of its own.  Description words are
    taken from the whole text, with every digit as 0.  Amounts count by their power of two.  Tokens are
    deduplicated per key by a distributed distinct before they are gathered,
    so a hot key contributes its vocabulary, not its rows.
    """
    t = transactions.where(F.col("merchant_key").isNotNull() & (F.col("merchant_key") != ""))
    keys = t.select("merchant_key").distinct()
    key_words = F.split(F.lower("merchant_key"), "[^a-z]+")
    kw = keys.select("merchant_key", F.explode(key_words).alias("w")).select("merchant_key", F.concat(F.lit("k:"), "w").alias("tok"))
    last = keys.select(
        "merchant_key", F.concat(F.lit("l:"), F.try_element_at(F.filter(key_words, lambda w: w != ""), F.lit(-1))).alias("tok")
    ).where(F.col("tok").isNotNull())
    words_of = F.split(F.regexp_replace(F.lower("description"), "[0-9]", "0"), r"[^\p{L}0]+")
    dw = t.select("merchant_key", F.explode(F.transform(words_of, lambda w: F.concat(F.lit("d:"), w))).alias("tok"))
    size = F.floor(F.log2(F.abs(F.col("amount").cast("double")) + 1)).cast("string")
    values = F.array(F.concat(F.lit("r:"), F.col("cashback_rate").cast("string")), F.concat(F.lit("a:"), size))
    vw = t.select("merchant_key", F.explode(values).alias("tok")).where(F.col("tok").isNotNull())
    words = kw.unionByName(last).unionByName(dw).unionByName(vw).where(F.length("tok") > 2).distinct()
    of_key = F.col("tok").rlike("^[kl]:")
    tokens = words.withColumn("tok", F.explode(F.array_repeat("tok", F.when(of_key, KEY_WORD_WEIGHT).otherwise(1)))).groupBy("merchant_key").agg(
        F.collect_list("tok").alias("tokens")
    )
    # Every key keeps a row, with no tokens when it has no words.
    return keys.join(tokens, "merchant_key", "left").select(
        "merchant_key", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens")
    )


def category_labels(dim: DataFrame) -> DataFrame:
    """Keys with exactly one distinct dimension row whose category is on the list."""
    rows = dim.where(F.col("match_key").isNotNull()).select(*MERCHANT_COLUMNS).distinct()
    single = rows.groupBy("match_key").agg(F.count(F.lit(1)).alias("_n"), F.first("category").alias("category")).where(F.col("_n") == 1)
    return single.where(F.col("category").isin(CATEGORIES)).select(F.col("match_key").alias("merchant_key"), "category")


def train_category_model(features: DataFrame, labels: DataFrame):
    """Fit the tokens -> category pipeline on labelled keys."""
    train = features.join(small_side(labels), "merchant_key")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(smoothing=0.5, modelType="multinomial"),
    ])
    return pipeline.fit(train)


def predict_categories(model, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(features)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select("merchant_key", "predicted_category", confidence.cast("double").alias("confidence"))


def merchant_category_classifier(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Train on mapped keys and predict a category for every unmapped key.

    Without any mapped key to learn from, category and confidence are NULL.
    """
    features = _key_tokens(transactions).persist()
    labels = category_labels(dim)
    known = not features.join(small_side(labels), "merchant_key").isEmpty()
    dim_keys = small_side(dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key")).distinct())
    unmapped = features.join(dim_keys, "merchant_key", "left_anti")
    # Predictions (one row per unmapped key) are stored, then the cached features released.
    if known:
        predicted = checkpointed(predict_categories(train_category_model(features, labels), unmapped))
    else:
        predicted = checkpointed(unmapped.selectExpr("merchant_key", "cast(null as string) as predicted_category", "cast(null as double) as confidence"))
    features.unpersist()
    return predicted


def holdout_accuracy(transactions: DataFrame, dim: DataFrame, fraction: float = 0.1, seed: int = 7) -> float:
    """Accuracy on a random ``fraction`` of labelled keys held out from training."""
    features = _key_tokens(transactions)
    labelled = features.join(small_side(category_labels(dim)), "merchant_key").persist()
    test, train = labelled.randomSplit([fraction, 1 - fraction], seed)
    model = train_category_model(train.select("merchant_key", "tokens"), train.select("merchant_key", "category"))
    pred = predict_categories(model, test.select("merchant_key", "tokens")).join(test.select("merchant_key", "category"), "merchant_key")
    row = pred.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("acc")).first()
    labelled.unpersist()
    return float(row["acc"]) if row["acc"] is not None else float("nan")


def _monthly_totals(enriched: DataFrame, as_of: dt.date | None) -> DataFrame:
    """``category, month, _i, amount_total`` for every month from a category's first to the last of all; 0 without spend.

    Transactions dated after ``as_of`` (by default today) are left out: a mistyped year would move the last month.
    ``_i`` counts months.  The result has one row per category and month and is stored, since it is read several times.
    """
    today = F.current_date() if as_of is None else F.lit(as_of)
    spent = checkpointed(
        enriched.where(F.col("posted_at").isNotNull() & F.col("amount").isNotNull() & (F.to_date("posted_at") <= today))
        .groupBy(C.month_start("posted_at").alias("month"), "category").agg(F.sum("amount").alias("amount_total"))
        .withColumn("_i", F.year("month") * 12 + F.month("month") - 1)
    )
    last = spent.agg(F.max("_i")).first()[0]
    months = spent.groupBy("category").agg(F.min("_i").alias("_first")).select(
        F.col("category").alias("c"), F.explode(F.sequence("_first", F.lit(last).cast("int"))).alias("i")
    )
    filled = months.join(spent, F.col("c").eqNullSafe(F.col("category")) & (F.col("i") == F.col("_i")), "left")
    return filled.select(
        F.col("c").alias("category"), F.make_date((F.col("i") / 12).cast("int"), F.col("i") % 12 + 1, F.lit(1)).alias("month"),
        F.col("i").alias("_i"), F.coalesce("amount_total", F.lit(0)).cast(spent.schema["amount_total"].dataType).alias("amount_total"),
    )


def monthly_spend_forecast(enriched: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Next month's spend per category: a least-squares trend over its whole history.

    Per category the monthly totals from its first month to the latest month in
    the data, 0 where nothing was spent, are fitted with ``regr_slope`` and
    ``regr_intercept``; the forecast is the trend's value one month later,
    with the residual standard deviation as a spread.  Categories with a
    single month fall back to that month's total.  Dates after ``as_of`` (by default today) do not count;
    :func:`transaction_anomaly_scores` lists such transactions with the reason ``date``.
    """
    recent = _monthly_totals(enriched, as_of)
    last = recent.select(F.max("_i")).scalar()
    y = F.col("amount_total").cast("double")
    fit = recent.groupBy("category").agg(
        F.regr_slope(y, F.col("_i").cast("double")).alias("_slope"),
        F.regr_intercept(y, F.col("_i").cast("double")).alias("_intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg(y).alias("_mean"),
        F.max(F.struct("_i", "amount_total")).alias("_last"),
    )
    nxt = last + 1
    trend = F.col("f._intercept") + F.col("f._slope") * nxt
    forecast = F.coalesce(trend, F.col("f._mean"))
    r, f = recent.alias("r"), fit.alias("f")
    resid = r.join(f, F.col("r.category").eqNullSafe(F.col("f.category"))).select(
        F.col("r.category").alias("category"),
        F.pow(
            F.col("r.amount_total").cast("double")
            - F.coalesce(F.col("f._intercept") + F.col("f._slope") * F.col("r._i"), F.col("f._mean")),
            2,
        ).alias("_sq"),
    )
    spread = resid.groupBy("category").agg(F.sqrt(F.avg("_sq")).alias("residual_std")).alias("s")
    out = f.join(spread, F.col("f.category").eqNullSafe(F.col("s.category"))).select(
        F.col("f.category").alias("category"),
        F.make_date((F.lit(nxt) / 12).cast("int"), (F.lit(nxt) % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        forecast.cast("decimal(20,2)").alias("forecast_amount"),
        F.col("f._last.amount_total").alias("last_month_amount"),
        F.col("f._slope").cast("double").alias("monthly_trend"),
        F.col("s.residual_std").cast("double").alias("residual_std"),
        F.col("f.history_months"),
    )
    return out


def transaction_anomaly_scores(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Score every transaction for review; higher is more unusual.

    Components, each in [0, 1] and summed into ``score``:
      * amount: distance of log|amount| from the key's median, in units of the
        key's inter-quartile range (quantile sketches per key, hot-key safe);
      * cashback: stored cashback differs from |amount| x rate rounded;
      * rate: a rate not used by most of the key's rows;
      * unmapped: the key has no dimension row;
      * date: the date is missing, or falls far outside the key's usual span.
    ``reasons`` lists the components above 0.5.  Keys with too few rows of their own for a
    distribution (under 5; for dates under 20) are compared with that of all transactions, and their
    rates with the rates that at least 1% of all rows have.
    """
    t = transactions
    la = F.log1p(F.abs(F.col("amount").cast("double")))
    stats = t.where(F.col("merchant_key").isNotNull() & F.col("amount").isNotNull()).groupBy("merchant_key").agg(
        F.percentile_approx(la, [0.25, 0.5, 0.75], 1000).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
        F.mode("cashback_rate", True).alias("_usual_rate"),
        F.percentile_approx(F.unix_seconds("posted_at"), [0.01, 0.99], 1000).alias("_span"),
    )
    dim_keys = small_side(dim.where(F.col("match_key").isNotNull()).select(F.col("match_key").alias("merchant_key")).distinct().withColumn("_mapped", F.lit(True)))
    j = t.join(small_side(stats, computed=True), "merchant_key", "left").join(dim_keys, "merchant_key", "left")
    overall = t.agg(
        F.percentile_approx(la, [0.25, 0.5, 0.75], 1000).alias("_all_q"), F.percentile_approx(F.unix_seconds("posted_at"), [0.01, 0.99], 1000).alias("_all_span")
    )
    per_rate = t.groupBy("cashback_rate").agg(F.count(F.lit(1)).alias("_r"))
    common = per_rate.where(F.col("_r") >= 0.01 * F.lit(t.count())).agg(F.collect_set("cashback_rate").alias("_common_rates"))
    j = j.crossJoin(F.broadcast(overall.crossJoin(common)))  # one row
    n = F.coalesce("_n", F.lit(0))
    q = F.when(n >= 5, F.col("_q")).otherwise(F.col("_all_q"))
    span = F.when(n >= 20, F.col("_span")).otherwise(F.col("_all_span"))
    iqr = F.greatest(q[2] - q[0], F.lit(0.1))
    amount_score = F.coalesce(F.least(F.abs(la - q[1]) / (3 * iqr), F.lit(1.0)), F.lit(0.0))
    magnitude = F.round(F.abs("amount") * F.col("cashback_rate"), 2)
    expected = F.when(F.col("amount") < 0, -magnitude).otherwise(magnitude)
    cashback_score = F.when(F.col("cashback").isNotNull() & expected.isNotNull() & (F.col("cashback") != expected), F.lit(1.0)).otherwise(F.lit(0.0))
    usual = F.when(n >= 5, F.col("cashback_rate").eqNullSafe(F.col("_usual_rate"))).otherwise(F.coalesce(F.array_contains("_common_rates", F.col("cashback_rate")), F.lit(True)))
    rate_score = F.when(~usual, F.lit(0.6)).otherwise(F.lit(0.0))
    unmapped_score = F.when(F.col("merchant_key").isNotNull() & F.col("_mapped").isNull(), F.lit(0.3)).otherwise(F.lit(0.0))
    ts = F.unix_seconds("posted_at")
    outside = (ts < span[0] - 90 * 86400) | (ts > span[1] + 90 * 86400)
    date_score = F.when(F.col("posted_at").isNull(), F.lit(1.0)).when(outside, F.lit(0.7)).otherwise(F.lit(0.0))
    parts = {"amount": amount_score, "cashback": cashback_score, "rate": rate_score, "unmapped": unmapped_score, "date": date_score}
    scored = j.select("*", *[c.alias(f"_{k}") for k, c in parts.items()])
    total = sum((F.col(f"_{k}") for k in parts), F.lit(0.0))
    reasons = F.filter(F.array(*[F.when(F.col(f"_{k}") > 0.5, F.lit(k)) for k in parts]), lambda x: x.isNotNull())
    cols = [c for c in transactions.columns]
    return scored.select(*cols, F.round(total, 4).alias("score"), reasons.alias("reasons"))


def forecast_backtest(enriched: DataFrame, months: int = 6, as_of: dt.date | None = None) -> DataFrame:
    """Forecast each of the last ``months`` months from the months before it only.

    For every category and held-out month the same least-squares trend as
    :func:`monthly_spend_forecast` is fitted over all
    months before it; the result compares that forecast with the actual
    spend.  Monthly totals are small (months x categories), so the held-out
    months are a bounded list joined to them by month range.
    """
    monthly = checkpointed(_monthly_totals(enriched, as_of))
    last = monthly.agg(F.max("_i")).first()[0]
    if last is None:
        return monthly.sparkSession.createDataFrame(
            [], "category string, month date, forecast_amount decimal(20,2), actual_amount decimal(20,2), "
                "error decimal(21,2), abs_pct_error double, history_months bigint"
        )
    targets = monthly.sparkSession.range(last - months + 1, last + 1).select(F.col("id").cast("int").alias("_t"))
    window = monthly.join(F.broadcast(targets), F.col("_i") < F.col("_t"))
    y, x = F.col("amount_total").cast("double"), F.col("_i").cast("double")
    fit = window.groupBy("category", "_t").agg(
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"), F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    forecast = F.coalesce(F.col("_intercept") + F.col("_slope") * F.col("_t"), F.col("_mean")).cast("decimal(20,2)")
    f = fit.select("category", "_t", forecast.alias("forecast_amount"), "history_months").alias("f")
    a = monthly.select(F.col("category").alias("_c"), F.col("_i").alias("_t2"), "month", F.col("amount_total").alias("actual_amount")).alias("a")
    joined = f.join(a, F.col("f.category").eqNullSafe(F.col("a._c")) & (F.col("f._t") == F.col("a._t2")))
    error = (F.col("forecast_amount") - F.col("actual_amount")).cast("decimal(21,2)")
    ape = F.when(F.col("actual_amount") != 0, F.abs(error.cast("double") / F.col("actual_amount").cast("double")))
    return joined.select("category", "month", "forecast_amount", "actual_amount", error.alias("error"), ape.alias("abs_pct_error"), "history_months")
