"""Nightly-price models over short-stay listings, with Spark ML pipelines.

Category columns are indexed by falling frequency (ties by ascending string), rows with a NULL
or unseen category are dropped, and features are the category indexes (or their indicator
vectors) followed by every double column except the label. Fitting, scoring and evaluation
are distributed; only fitted parameters and a one-row summary reach the driver.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.wrapper import JavaWrapper
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kestrel.session import read_table, scratch_path


CATEGORICAL = ["host_is_superhost", "cancellation_policy", "instant_bookable", "neighbourhood_cleansed",
               "zipcode", "property_type", "room_type", "bed_type"]
LABEL = "price"


def double_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Every double column except the label, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType) and f.name != label]


# ---------------------------------------------------------------- splitting

def keyed_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                name: str = "split") -> DataFrame:
    """'train' or 'test' per row as a function of the key and seed only: equal keys always land
    together and repartitioning changes nothing."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn(name, F.when(u < share, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """Keyed split when ``key`` is given, else Spark's seeded random split."""
    if key is None:
        return tuple(df.randomSplit(list(weights), seed))
    marked = keyed_split(df, key, weights, seed, "_split")
    return (marked.where(F.col("_split") == "train").drop("_split"),
            marked.where(F.col("_split") == "test").drop("_split"))


def listing_split(spark: SparkSession, root: str) -> DataFrame:
    """Each listing marked 'train' or 'test' (80/20, seed 42) by its id."""
    return keyed_split(read_table(spark, root, "listing"), "listing_id").select("listing_id", "split")


# ---------------------------------------------------------------- indexing and features

def category_indexer(cols: list[str] = CATEGORICAL, suffix: str = "_index") -> StringIndexer:
    """Indexer of the category columns by falling frequency, skipping rows with NULL or unseen values."""
    return StringIndexer(inputCols=cols, outputCols=[c + suffix for c in cols], handleInvalid="skip",
                         stringOrderType="frequencyDesc")


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's categories replaced by their frequency ranks."""
    listing = read_table(spark, root, "listing")
    indexed = category_indexer().fit(listing).transform(listing)
    return indexed.select("listing_id", *[c + "_index" for c in CATEGORICAL])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The forest's input vector, as an array: eight category indexes, then the double columns."""
    listing = read_table(spark, root, "listing")
    indexed = category_indexer().fit(listing).transform(listing)
    assembler = VectorAssembler(inputCols=[c + "_index" for c in CATEGORICAL] + double_columns(listing),
                                outputCol="vec")
    return assembler.transform(indexed).select("listing_id", vector_to_array("vec").alias("features"), LABEL)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Room type as an indicator vector with the last category dropped."""
    listing = read_table(spark, root, "listing")
    model = Pipeline(stages=[
        StringIndexer(inputCol="room_type", outputCol="room_type_index", handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["room_type_index"], outputCols=["room_type_ohe"], dropLast=True),
    ]).fit(listing)
    return model.transform(listing).select("listing_id", "room_type",
                                           vector_to_array("room_type_ohe").alias("room_type_vec"))


# ---------------------------------------------------------------- random forest

def fit_random_forest(train: DataFrame, label: str = LABEL, num_trees: int = 20, max_depth: int = 5,
                      max_bins: int = 40, seed: int = 42) -> PipelineModel:
    """Index categories, assemble features and fit a regression forest.

    The forest reads a category's frequency rank as an ordinary number. It then needs no bin per
    category, and ``max_bins`` holds however many categories the data have.
    """
    indexer = category_indexer(suffix="Rank").fit(train)
    numbers = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"`{c}Rank` + 0D AS `{c}Index`" for c in CATEGORICAL) + " FROM __THIS__")
    features = [c + "Index" for c in CATEGORICAL] + double_columns(train, label)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestRegressor(labelCol=label, featuresCol="features", numTrees=num_trees,
                                   maxDepth=max_depth, maxBins=max_bins, seed=seed)
    prepared = assembler.transform(numbers.transform(indexer.transform(train)))
    return PipelineModel(stages=[indexer, numbers, assembler, forest.fit(prepared)])


def forest_feature_names(model: PipelineModel) -> list[str]:
    """The forest's input columns, in vector order."""
    return list(model.stages[-2].getInputCols())


def feature_importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Feature names with the forest's impurity importances, largest first."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(forest_feature_names(model), [float(v) for v in values]))
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.desc("importance"), "feature"))


def counted_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """RMSE, R² and the number of rows in one pass: R² = 1 - SSE / (n · population variance of the label)."""
    err = (F.col(label) - F.col(prediction))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                   F.var_pop(label).alias("var"))
    return stats.select(F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"), "n")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """RMSE and R² of predictions against their labels."""
    return counted_metrics(df, label, prediction).select("rmse", "r2")


def rf_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Split 80/20 by listing id (seed 42), fit the forest, evaluate on the test rows, and save
    the model and its importances; returns the row counts used and the test metrics."""
    listing = read_table(spark, root, "listing")
    train, test = train_test_split(listing, (0.8, 0.2), 42, key="listing_id")
    model = fit_random_forest(train)
    base = scratch_path(spark, "rf-price-model")
    model.write().overwrite().save(f"{base}/model")
    feature_importance_table(spark, model).write.mode("overwrite").parquet(f"{base}/importances")
    metrics = counted_metrics(model.transform(test), LABEL, "prediction")
    n_train = model.stages[0].transform(train).count()
    out = metrics.select(F.lit(n_train).cast("bigint").alias("n_train"),
                         F.col("n").alias("n_test"), "rmse", "r2")
    out.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def saved_importances(spark: SparkSession, model_path: str) -> DataFrame:
    """The features of a saved price forest ranked by impurity importance; nothing is fitted."""
    return feature_importance_table(spark, PipelineModel.load(model_path))


# ---------------------------------------------------------------- linear model

# Most columns, the largest category's indicators left out, that the linear model solves for at once.
MAX_FEATURES = 4096
# Standardised columns vary in a direction if they do by more than this share of the most that they vary in any.
RANK_TOLERANCE = 1e-10


def vector_products(rows: DataFrame) -> np.ndarray:
    """The products of every two entries of the only column, a vector, added up over all rows."""
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows)).computeGramianMatrix().toArray()


def least_squares_with_levels(rows: DataFrame, level: str, last: int, scale: np.ndarray) -> tuple[np.ndarray, float, dict[int, float]]:
    """Minimum-norm least squares of the last entry of the vector ``z`` on its other entries, an intercept and
    an indicator for every value of ``level`` but ``last``: the entries' weights, the intercept, the indicators' weights.

    The indicators take up each level's mean, so the other weights follow from the deviations from it alone, and
    there is no limit to the number of levels. Where these deviations leave weights open, those are
    chosen that make the norm of all weights smallest. ``scale`` says by what each entry was divided, since
    the norm counts the weights of the entries as they were.
    """
    levels = (rows.groupBy(F.col(level).cast("int").alias("level"))
              .agg(Summarizer.mean(F.col("z")).alias("mean"), F.count(F.lit(1)).alias("n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        mean = vector_to_array("mean")
        between = vector_products(levels.select(array_to_vector(F.transform(mean, lambda m: m * F.sqrt("n")))))
        within = (vector_products(rows.select("z")) - between) / levels.agg(F.sum("n")).first()[0]
        values, directions = np.linalg.eigh(within[:-1, :-1])
        firm = values > RANK_TOLERANCE * max(values[-1], 1.0)
        weights = directions[:, firm] @ (directions[:, firm].T @ within[:-1, -1] / values[firm])

        # The last level has no indicator: the intercept fits its mean, or the average mean if no row has it.
        base = levels.where(F.col("level") == last).select("mean").first() or levels.agg(Summarizer.mean(F.col("mean"))).first()
        origin = base[0].toArray()
        away = levels.select("level", F.zip_with(mean, F.lit(origin.tolist()), lambda m, o: m - o).alias("away"))
        if not firm.all():
            spread = vector_products(away.select(array_to_vector("away")))
            norm, free = np.diag(scale[:-1] ** -2) + spread[:-1, :-1], directions[:, ~firm]
            weights = weights + free @ np.linalg.solve(free.T @ norm @ free, free.T @ (spread[:-1, -1] - norm @ weights))
        terms = F.zip_with("away", F.lit([*(-weights).tolist(), 1.0]), lambda a, w: a * w)
        # One number per level, which the fitted model holds anyway.
        effects = away.select("level", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)).collect()
    finally:
        levels.unpersist()
    return weights, float(origin[-1] - origin[:-1] @ weights), {k: effect for k, effect in effects if k != last}


def fit_linear_regression(train: DataFrame, label: str = LABEL) -> PipelineModel:
    """Least squares with intercept over one-hot categories (last dropped) and the double columns.

    When the design lacks full rank (collinear indicator or missing-value columns), least
    squares has many solutions; this is the one whose coefficients have the smallest norm. The category
    with the most values, such as the zip code, may have any number of them. The other columns,
    indicators included, may be ``MAX_FEATURES`` at most; more raise an error.
    """
    indexer = category_indexer().fit(train)
    sizes = {c: len(labels) - 1 for c, labels in zip(CATEGORICAL, indexer.labelsArray)}
    largest, numbers = max(sizes, key=sizes.get), double_columns(train, label)
    if (features := sum(sizes.values()) - sizes[largest] + len(numbers)) > MAX_FEATURES:
        raise ValueError(f"{features} features besides {largest}, of which the exact solver takes {MAX_FEATURES}: group rare categories first")
    indexed = indexer.transform(train)
    encoder = OneHotEncoder(inputCols=[c + "_index" for c in CATEGORICAL],
                            outputCols=[c + "_vec" for c in CATEGORICAL], dropLast=True).fit(indexed)
    assembler = VectorAssembler(inputCols=[c + "_vec" for c in CATEGORICAL] + numbers,
                                outputCol="features")

    solved = VectorAssembler(inputCols=[c + "_vec" for c in CATEGORICAL if c != largest] + numbers + [label], outputCol="raw")
    raw = solved.transform(encoder.transform(indexed)).select(largest + "_index", "raw")
    scaler = StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True).fit(raw)
    mean, deviation = scaler.mean.toArray(), scaler.std.toArray()
    scale = np.where(deviation > 0, deviation, 1.0)
    weights, intercept, effects = least_squares_with_levels(scaler.transform(raw), largest + "_index", sizes[largest], scale)

    weights = weights * scale[-1] / scale[:-1]
    intercept = mean[-1] + scale[-1] * intercept - mean[:-1] @ weights
    at = sum(sizes[c] for c in CATEGORICAL[:CATEGORICAL.index(largest)])
    indicators = [scale[-1] * effects.get(k, 0.0) for k in range(sizes[largest])]
    model = linear_model(np.concatenate([weights[:at], indicators, weights[at:]]), float(intercept))
    return PipelineModel(stages=[indexer, encoder, assembler, model])


def linear_model(coefficients: np.ndarray, intercept: float) -> LinearRegressionModel:
    """Spark's linear model of the column ``features`` with given coefficients, to be saved and applied like a fitted one."""
    return LinearRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.regression.LinearRegressionModel", f"LinearRegression_{uuid.uuid4().hex[:12]}",
        Vectors.dense(coefficients), intercept))


def linear_model_split(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on listing ids not divisible by 5, test on the rest."""
    return listing.where(F.col("listing_id") % 5 != 0), listing.where(F.col("listing_id") % 5 == 0)


def save_price_forest(spark: SparkSession, root: str) -> str:
    """Fit the price forest on the training listings and save it; returns its path."""
    train, _ = train_test_split(read_table(spark, root, "listing"), (0.8, 0.2), 42, key="listing_id")
    path = scratch_path(spark, "price-forest")
    fit_random_forest(train).write().save(path)
    return path


def save_linear_model(spark: SparkSession, root: str) -> str:
    """Fit the linear price model on the training listings and save it; returns its path."""
    listing = read_table(spark, root, "listing")
    train, _ = linear_model_split(listing)
    path = scratch_path(spark, "linear-price-model")
    fit_linear_regression(train).write().overwrite().save(path)
    return path


def score_table(model_path: str, df: DataFrame) -> DataFrame:
    """Reload a saved pipeline and append its predictions; rows it cannot index are dropped."""
    return PipelineModel.load(model_path).transform(df)


def linear_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and reload the linear price model, then score the held-out listings."""
    path = save_linear_model(spark, root)
    _, test = linear_model_split(read_table(spark, root, "listing"))
    return score_table(path, test).select("listing_id", LABEL, "prediction")


def score_listings(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Score every listing that the saved price model can index; nothing is fitted."""
    return score_table(model_path, read_table(spark, root, "listing")).select("listing_id", "prediction")


# ---------------------------------------------------------------- missing values

GAP_COLUMNS = ["bedrooms", "bathrooms", "beds", "review_scores_rating", "review_scores_accuracy",
               "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
               "review_scores_location", "review_scores_value"]


def fill_gaps(raw: DataFrame, path: str) -> DataFrame:
    """Raw listings, one row each, with missing numbers replaced by their column's exact median.

    A matching ``_na`` column is 1.0 where the value was missing. A column without any value stays
    NULL. The table is written to ``path`` and read back.
    """
    present = {c: F.when(~F.isnan(c), F.col(c)) for c in GAP_COLUMNS}
    listings = raw.dropDuplicates(["listing_id"]).withColumns(present)
    medians = listings.agg(*(F.median(c).alias(c) for c in GAP_COLUMNS)).first()
    flags = {f"{c}_na": F.col(c).isNull().cast("double") for c in GAP_COLUMNS}
    filled = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in GAP_COLUMNS}
    complete = listings.withColumns(flags).withColumns(filled)
    others = [c for c in raw.columns if c != LABEL]
    complete.select(*others, *flags, LABEL).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- grouped prices

def exact_medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group, from a histogram of distinct values.

    Rows are first counted per (group, value), which combines on the map side and shrinks a
    hot group to its distinct values; a running count over the sorted distinct values then
    finds the middle rank(s). No task ever holds a group's raw rows.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("_cum", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return (ranked.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
                 F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
            .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(name)))


def price_by_neighbourhood(listing: DataFrame) -> DataFrame:
    """Listing count, mean and exact median price per neighbourhood and room type."""
    keys = ["neighbourhood_cleansed", "room_type"]
    stats = listing.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), F.avg(LABEL).alias("mean_price"))
    medians = exact_medians(listing, keys, LABEL, "median_price")
    cond = [stats[k].eqNullSafe(medians[k]) for k in keys]
    return stats.join(medians, cond).select(*[stats[k] for k in keys], "listings", "mean_price", "median_price")


def listing_price_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Listing count, mean and exact median nightly price per neighbourhood and room type."""
    return price_by_neighbourhood(read_table(spark, root, "listing"))


LISTING_PRICE_BY_NEIGHBOURHOOD_SQL = """
SELECT neighbourhood_cleansed, room_type, COUNT(*) AS listings, AVG(price) AS mean_price,
       MEDIAN(price) AS median_price
FROM listing GROUP BY neighbourhood_cleansed, room_type
"""

INDEX_CATEGORIES_SQL = "\n".join([
    "WITH " + ",\n".join(
        f"r{i} AS (SELECT {c}, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS DOUBLE) AS {c}_index "
        f"FROM listing WHERE {c} IS NOT NULL GROUP BY {c})" for i, c in enumerate(CATEGORICAL)),
    "SELECT l.listing_id, " + ", ".join(f"r{i}.{c}_index" for i, c in enumerate(CATEGORICAL)),
    "FROM listing l " + " ".join(f"JOIN r{i} ON r{i}.{c} = l.{c}" for i, c in enumerate(CATEGORICAL)),
])



ONE_HOT_ENCODE_SQL = """
WITH r AS (SELECT room_type, row_number() OVER (ORDER BY COUNT(*) DESC, room_type) - 1 AS idx
           FROM listing WHERE room_type IS NOT NULL GROUP BY room_type),
     k AS (SELECT COUNT(*) AS k FROM r)
SELECT l.listing_id, l.room_type,
       list_transform(range((SELECT k FROM k) - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END::DOUBLE)
         AS room_type_vec
FROM listing l JOIN r ON r.room_type = l.room_type
"""

# The listing table's double columns other than the price, in table order (the feature tail).
LISTING_DOUBLE_FEATURES = [
    "host_total_listings_count", "latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds",
    "minimum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "bedrooms_na", "bathrooms_na", "beds_na",
    "review_scores_rating_na", "review_scores_accuracy_na", "review_scores_cleanliness_na",
    "review_scores_checkin_na", "review_scores_communication_na", "review_scores_location_na",
    "review_scores_value_na",
]

ASSEMBLE_FEATURES_SQL = "\n".join([
    "WITH " + ",\n".join(
        f"r{i} AS (SELECT {c}, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS DOUBLE) AS {c}_index "
        f"FROM listing WHERE {c} IS NOT NULL GROUP BY {c})" for i, c in enumerate(CATEGORICAL)),
    "SELECT l.listing_id, [" + ", ".join([f"r{i}.{c}_index" for i, c in enumerate(CATEGORICAL)]
                                         + [f"l.{c}" for c in LISTING_DOUBLE_FEATURES]) + "] AS features, l.price",
    "FROM listing l " + " ".join(f"JOIN r{i} ON r{i}.{c} = l.{c}" for i, c in enumerate(CATEGORICAL)),
])
