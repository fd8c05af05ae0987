"""Feature encoding for the arrest model: dictionaries, vectors and the split.

Categories become ordinals by the dictionary rule - index 0 for the most
frequent value, then by frequency descending, ties by value in code-point
order - which is MLlib's ``StringIndexer`` with ``frequencyDesc``. Rows
with a null or unseen value are skipped rather than given a new index. The
indexers keep nominal metadata, so tree learners treat both indices as
categorical while district and hour stay numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.draws import uniform_draw

# A hash that tells stored rows apart, whatever the session's partitioning.
ROW_KEY = "_row_key"

# Model inputs in vector order, and the raw columns the two indices encode.
FEATURE_NAMES = ("district", "category_index", "hour", "domestic_index")
INDEXED = (("primary_type", "category_index"), ("domestic_str", "domestic_index"))


def learn_dictionary(df: DataFrame, column: str, count_col: str | None = None) -> DataFrame:
    """value, frequency and index of every non-null value of ``column``.

    A row counts once, or as often as its ``count_col`` says.

    The dictionary has one row per distinct value - the same set an indexer
    model holds - so ranking it in one ordered window is bounded by the
    dictionary size, not by the data.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        (F.sum(count_col) if count_col else F.count(F.lit(1))).alias("frequency")
    )
    order = Window.orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def indexers(pairs: Sequence[tuple[str, str]] = INDEXED) -> list[StringIndexer]:
    """One frequency-ordered indexer per (input, output) pair, skipping invalid rows."""
    return [
        StringIndexer(inputCol=src, outputCol=dst, handleInvalid="skip", stringOrderType="frequencyDesc")
        for src, dst in pairs
    ]


def assembler(names: Sequence[str] = FEATURE_NAMES, out_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(names), outputCol=out_col, handleInvalid="error")


def feature_stages() -> list:
    """Indexers for category and domestic text, then the four-slot assembler."""
    return [*indexers(), assembler()]


def fit_features(train: DataFrame, count_col: str | None = None) -> PipelineModel:
    """Learn the dictionaries on ``train`` only, whose rows may stand for ``count_col`` equal ones each."""
    if count_col is None:
        return Pipeline(stages=feature_stages()).fit(train)
    learned = []
    for src, dst in INDEXED:
        labels = [row.value for row in learn_dictionary(train, src, count_col).orderBy("index").collect()]
        learned.append(StringIndexerModel.from_labels(labels, src, dst, "skip"))
    return PipelineModel([*learned, assembler()])


def category_count(model: PipelineModel) -> int:
    """Size of the largest learned dictionary."""
    return max(len(stage.labels) for stage in model.stages if hasattr(stage, "labels"))


def features_array(col: str = "features") -> Column:
    """The feature vector as ``array<double>`` (vectors may be stored sparse)."""
    return vector_to_array(F.col(col), "float64")


def random_split(
    df: DataFrame,
    train_weight: float = 0.8,
    seed: int = 42,
    flag_col: str = "is_train",
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Flag each row for training with probability ``train_weight``.

    The draw is a hash of the seed and the ``key`` columns, or of ``ROW_KEY``
    where the rows carry one, so it doesn't depend on how the input is split
    into tasks; repeated rows have row keys of their own and draw separately.
    Rows without either draw ``rand(seed)``, which depends on the task.
    """
    key = key or ([ROW_KEY] if ROW_KEY in df.columns else None)
    draw = uniform_draw(seed, "split", *key) if key else F.rand(seed)
    return df.withColumn(flag_col, draw < F.lit(train_weight))


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    persist: bool = True,
    key: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sets, persisted (memory, spilling to disk) for reuse."""
    share = weights[0] / (weights[0] + weights[1])
    flagged = random_split(df, share, seed, "_is_train", key)
    train = flagged.filter(F.col("_is_train")).drop("_is_train")
    test = flagged.filter(~F.col("_is_train")).drop("_is_train")
    if persist:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        test = test.persist(StorageLevel.MEMORY_AND_DISK)
    return train, test
