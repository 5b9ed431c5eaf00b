"""Predict whether a monument has a picture. Unpictured monuments with high scores should be easy to photograph."""

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    substring,
    xxhash64,
)

from heritally.functions import codes, geo
from heritally.functions.measures import has_picture
from heritally.functions.place_names import clean_place_name, type_word
from heritally.models.logistic import score_sparse
from heritally.operators.lookups import join_lookup
from heritally.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 16


def pictured_propensity(catalog: DataFrame, folds: int = 3) -> DataFrame:
    """Return each id's ``pictured`` label and its ``probability`` as predicted from the catalog attributes.

    Predictions are out-of-fold: ids are hashed into folds, and each fold is scored by a model trained
    on the others to prevent label leakage. Monuments with identical features are aggregated into
    weighted rows, so training iterates over distinct feature sets instead of the full catalog. Feature
    tokens are hashed into sparse vectors, so none are dropped regardless of vocabulary size.
    """
    monuments = materialize(
        catalog.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            bool_or(has_picture()).alias("pictured"),
            F.max(_feature_tokens()).alias("traits"),
        )
        .withColumn("fold", pmod(xxhash64("id"), folds))
    )
    feature_sets = materialize(
        monuments.groupBy("fold", "traits").agg(
            count_if("pictured").alias("yes"), count("*").alias("all")
        )
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    feature_sets = hashing_tf.transform(feature_sets)

    label_counts = create_map(lit(True), "yes", lit(False), col("all") - col("yes"))
    labeled_df = feature_sets.select(
        "fold", "features", explode(label_counts).alias("pictured", "monuments")
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = labeled_df.where((col("fold") != fold) & (col("monuments") > 0))
        return score_sparse(
            feature_sets.where(col("fold") == fold), train_df, "pictured", "monuments"
        )

    scores = reduce(DataFrame.union, map(score_fold, range(folds))).select(
        "fold", "traits", "probability"
    )
    return join_lookup(monuments, scores, ["fold", "traits"]).select(
        "id", "pictured", "probability"
    )


def _feature_tokens() -> Column:
    """Build a token array of the distinct words in the name and ``feature=value`` strings for the other features."""
    monument_id = codes.normalize_id("id")
    features = {
        "has_article": col("name").contains("[["),
        "place": clean_place_name(col("municipality")),
        "place_type": type_word("municipality"),
        "has_point": geo.parse_point(col("lat"), col("lon")).isNotNull(),
        "region": codes.old_region(monument_id),
        "district_type": substring(monument_id, 4, 1),
    }
    name_tokens = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"\p{L}+"), 0
    )
    categorical_tokens = array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
    return concat(categorical_tokens, sort_array(array_distinct(name_tokens)))
