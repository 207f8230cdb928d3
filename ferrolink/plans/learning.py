"""Learned repairs of missing attributes with Spark ML: the country of a stop
from its position and name, and the route type of a route from its names and
stop pattern.

Training and prediction are distributed Spark ML pipelines; the holdout is a
fixed hash rule on the row key, so a rerun on the same data holds out the same
rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.geo import haversine_km, point_in_range
from ferrolink.functions.text import parse_int, upper_trim
from ferrolink.functions.transport import route_text
from ferrolink.plans.gtfs import trip_endpoints
from ferrolink.session import materialize

# Countries a stop may be assigned to.
STOP_COUNTRIES = ("FR", "DE", "GB", "IT", "ES", "NL", "FI", "BE", "AT", "PL", "SE", "NO", "DK", "CH")
# One row in this many (by key hash) is held out for measuring accuracy.
HOLDOUT_EVERY = 5
SEED = 7
# Stops of one name within this distance of each other are taken for one place.
SAME_PLACE_KM = 30.0


def holdout_rule(*keys: str) -> Column:
    """True for the held-out fifth: ``pmod(xxhash64(keys), 5) == 0``."""
    return F.pmod(F.xxhash64(*keys), F.lit(HOLDOUT_EVERY)) == 0


def _text_features(text_col: str, out: str, n: int = 1 << 8) -> list:
    tok = RegexTokenizer(inputCol=text_col, outputCol=f"{out}_tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    tf = HashingTF(inputCol=f"{out}_tokens", outputCol=out, numFeatures=n)
    return [tok, tf]


def _accuracy(predictions: DataFrame) -> float:
    ev = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction", metricName="accuracy")
    return float(ev.evaluate(predictions))


def name_votes(labelled: DataFrame) -> DataFrame:
    """Country and mean position per stop name whose labelled stops all agree on the country."""
    named = labelled.filter("name != ''").groupBy("name").agg(
        F.min("country").alias("name_vote"),
        F.max("country").alias("_other"),
        F.avg("stop_lat").alias("_name_lat"),
        F.avg("stop_lon").alias("_name_lon"),
    )
    return named.filter(F.col("name_vote") == F.col("_other")).drop("_other")


def _stop_country_model(train: DataFrame, trees: int, depth: int):
    indexer = StringIndexer(inputCol="country", outputCol="label_index", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=["stop_lat", "stop_lon", "diag_sum", "diag_diff", "name_tf"], outputCol="features")
    # Every split may use the coordinates: sampling a subset of the many name
    # features would hide them from most splits.
    forest = RandomForestClassifier(
        labelCol="label_index",
        featuresCol="features",
        numTrees=trees,
        maxDepth=depth,
        seed=SEED,
        featureSubsetStrategy="all",
        subsamplingRate=0.8,
    )
    return Pipeline(stages=[indexer, *_text_features("name", "name_tf"), assembler, forest]).fit(train)


def _predict_countries(model, votes: DataFrame, rows: DataFrame) -> DataFrame:
    """The vote of near stops of the same name, else the forest's prediction."""
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="forest_country", labels=labels)
    scored = back.transform(model.transform(rows.withColumn("country", F.lit(labels[0]))))
    near = haversine_km("stop_lat", "stop_lon", "_name_lat", "_name_lon") <= SAME_PLACE_KM
    return scored.join(votes, "name", "left").withColumn(
        "predicted_country", F.coalesce(F.when(near, F.col("name_vote")), F.col("forest_country"))
    )


def stop_country_imputation(resolved_stops: DataFrame, trees: int = 50, depth: int = 16) -> DataFrame:
    """Predict the country of stops that have none, from their name and coordinates.

    A stop near labelled stops of the same name takes their country, if they agree
    (the same station appears in several feeds); any other stop takes a random
    forest's prediction from its coordinates and name tokens. Accuracy is
    measured on the held-out fifth with votes and forest learned from the rest;
    predictions then use everything labelled.
    """
    stops = resolved_stops.filter(point_in_range("stop_lat", "stop_lon")).select(
        "feed_id",
        "stop_id",
        "stop_lat",
        "stop_lon",
        (F.col("stop_lat") + F.col("stop_lon")).alias("diag_sum"),
        (F.col("stop_lat") - F.col("stop_lon")).alias("diag_diff"),
        F.lower(F.trim(F.coalesce(F.col("stop_name"), F.lit("")))).alias("name"),
        upper_trim("stop_country").alias("country"),
    )
    labelled = materialize(stops.filter(F.col("country").isin(*STOP_COUNTRIES)), "stop_country_labelled")
    missing = stops.filter(F.col("country").isNull() | F.col("country").isin("", "NAN", "NULL"))
    held = holdout_rule("feed_id", "stop_id")
    train, test = labelled.filter(~held), labelled.filter(held)

    checked = _predict_countries(_stop_country_model(train, trees, depth), name_votes(train), test.drop("country").join(
        test.select("feed_id", "stop_id", F.col("country").alias("truth")), ["feed_id", "stop_id"]
    ))
    accuracy = checked.agg(F.avg((F.col("predicted_country") == F.col("truth")).cast("double"))).first()[0] or 0.0
    final = _predict_countries(_stop_country_model(labelled, trees, depth), name_votes(labelled), missing.drop("country"))
    return final.select("feed_id", "stop_id", "predicted_country", F.lit(float(accuracy)).alias("holdout_accuracy"))


def route_features(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, resolved_stops: DataFrame) -> DataFrame:
    """Per route: name text, trip count, mean calls per trip and mean end-to-end distance."""
    ends = trip_endpoints(stop_times).select("feed_id", "trip_id", "n_calls", "departure_stop_id", "arrival_stop_id")
    coords = resolved_stops.select("feed_id", "stop_id", "stop_lat", "stop_lon")
    d = coords.select("feed_id", F.col("stop_id").alias("departure_stop_id"), F.col("stop_lat").alias("la1"), F.col("stop_lon").alias("lo1"))
    a = coords.select("feed_id", F.col("stop_id").alias("arrival_stop_id"), F.col("stop_lat").alias("la2"), F.col("stop_lon").alias("lo2"))
    trip_km = (
        ends.join(d, ["feed_id", "departure_stop_id"], "left")
        .join(a, ["feed_id", "arrival_stop_id"], "left")
        .withColumn("km", haversine_km("la1", "lo1", "la2", "lo2"))
    )
    per_route = (
        trips.select("feed_id", "trip_id", "route_id")
        .dropDuplicates(["feed_id", "trip_id"])
        .join(trip_km, ["feed_id", "trip_id"])
        .groupBy("feed_id", "route_id")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("n_calls").alias("mean_calls"),
            F.coalesce(F.avg("km"), F.lit(0.0)).alias("mean_km"),
        )
    )
    r = routes.select(
        "feed_id",
        "route_id",
        F.col("route_type").alias("route_type_raw"),
        parse_int("route_type").alias("route_type_int"),
        F.lower(route_text("route_short_name", "route_long_name", "route_desc")).alias("text"),
    ).dropDuplicates(["feed_id", "route_id"])
    return r.join(per_route, ["feed_id", "route_id"], "left").fillna(0, ["n_trips", "mean_calls", "mean_km"])


def route_type_imputation(features: DataFrame, trees: int = 30, depth: int = 10) -> DataFrame:
    """Predict route types of routes whose type is blank or not an integer."""
    labelled = materialize(features.filter(F.col("route_type_int").isNotNull()), "route_type_labelled").withColumn(
        "label_text", F.col("route_type_int").cast("string")
    )
    unknown = features.filter(F.col("route_type_int").isNull())
    held = holdout_rule("feed_id", "route_id")
    train, test = labelled.filter(~held), labelled.filter(held)
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["n_trips", "mean_calls", "mean_km", "text_tf"], outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_index",
        featuresCol="features",
        numTrees=trees,
        maxDepth=depth,
        seed=SEED,
        featureSubsetStrategy="all",
        subsamplingRate=0.8,
    )
    model = Pipeline(stages=[indexer, *_text_features("text", "text_tf"), assembler, forest]).fit(train)
    accuracy = _accuracy(model.transform(test))
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels)
    predicted = back.transform(model.transform(unknown.withColumn("label_text", F.lit(labels[0]))))
    return predicted.select(
        "feed_id",
        "route_id",
        "route_type_raw",
        F.col("predicted_text").cast("int").alias("predicted_route_type"),
        F.lit(accuracy).alias("holdout_accuracy"),
    )
