"""Rebalancing of minority classes by random oversampling or SMOTE."""

from __future__ import annotations

from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from segmentry.functions.draws import DEFAULT_SEED, random_fraction, random_index
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import freeze, choose_num_partitions
from segmentry.operators.neighbours import CELL_ROWS, nearest_neighbours, spot
from segmentry.operators.ranking import with_row_index
from segmentry.operators.reshape import select_columns, stack
from segmentry.operators.splits import ClassSizes, class_sizes

N_NEIGHBOURS = 5
APPROX_MAX_PROBES = 3

_SAMPLES_PER_TASK_RANGE = (100_000, 2_000_000)


def oversampling_deficits(sizes: ClassSizes, target_sizes: ClassSizes) -> ClassSizes:
    """Return the number of rows ``oversample`` adds per class, omitting classes that get none."""
    return {
        label: target_sizes[label] - size
        for label, size in sizes.items()
        if target_sizes.get(label, 0) > size
    }


def smote_deficits(sizes: ClassSizes) -> ClassSizes:
    """Return the number of rows ``smote`` adds per class, omitting classes that get none."""
    majority_size = max(sizes.values(), default=0)
    return {
        label: majority_size - size
        for label, size in sizes.items()
        if 2 <= size < majority_size
    }


def _sample_with_replacement(
    indexed_df: DataFrame,
    label_col: str,
    sizes: ClassSizes,
    deficits: ClassSizes,
    seed: int,
) -> DataFrame:
    """Sample each class's deficit from ``indexed_df`` with replacement, adding a per-class sample index ``draw``."""
    spark = indexed_df.sparkSession

    def sample_class_indices(label: Hashable, deficit: int) -> DataFrame:
        range_df = spark.range(
            deficit,
            numPartitions=choose_num_partitions(
                spark, deficit, *_SAMPLES_PER_TASK_RANGE
            ),
        )
        row_index = random_index(lit(sizes[label]), seed, f"row of {label}", "id")
        return range_df.select(
            lit(label).alias(label_col),
            col("id").alias("draw"),
            row_index.alias("number"),
        )

    sample_indices_df = stack(
        [sample_class_indices(label, deficit) for label, deficit in deficits.items()]
    )
    samples_per_row = max(deficit / sizes[label] for label, deficit in deficits.items())
    return lookup_join(
        sample_indices_df,
        [indexed_df],
        [label_col, "number"],
        "inner",
        most_per_key=samples_per_row,
    )


def oversample(
    df: DataFrame,
    label_col: str,
    target_sizes: Mapping[Hashable, int],
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows plus copies sampled with replacement to bring each class in ``target_sizes`` up to its size.

    ``is_copy`` flags the added rows and ``draw`` indexes them within their class. Classes that are empty or
    already large enough are left unchanged.
    """
    sizes = class_sizes(df, label_col)
    deficits = oversampling_deficits(sizes, target_sizes)
    original_df = df.selectExpr("*", "false AS is_copy", "bigint(NULL) AS draw")
    if not deficits:
        return original_df
    indexed_df = with_row_index(
        df.filter(col(label_col).isin(*deficits)), [label_col], [key], "number"
    )
    sampled_df = _sample_with_replacement(indexed_df, label_col, sizes, deficits, seed)
    return original_df.unionByName(
        select_columns(sampled_df.withColumn("is_copy", lit(True)), original_df.columns)
    )


def smote(
    df: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    max_probes: int | None = None,
    seed: int = DEFAULT_SEED,
    rows_per_cell: int = CELL_ROWS,
) -> DataFrame:
    """Oversample every class with at least two rows to the majority class size using SMOTE (Chawla et al., 2002).

    ``df`` needs a unique ``id``, a class code ``label`` and a ``features`` array with no missing values. Each
    synthetic row lies at x + ``gap`` * (z - x), where x is a random base row (``id``) and z (``neighbour_id``) is
    drawn at random from x's nearest neighbours in the same class. ``synthetic`` flags the added rows and ``draw``
    indexes them within their class. The neighbour search is exact unless ``max_probes`` limits it.
    """
    df = select_columns(df, ["id", "label", "features"])
    sizes = class_sizes(df, "label")
    deficits = smote_deficits(sizes)
    original_df = df.selectExpr(
        "*",
        "false AS synthetic",
        "nullif(id, id) AS neighbour_id",
        "double(NULL) AS gap",
        "bigint(NULL) AS draw",
    )
    if not deficits:
        return original_df

    indexed_df = with_row_index(
        df.filter(col("label").isin(*deficits)), ["label"], ["id"], "number"
    )
    base_df = freeze(
        _sample_with_replacement(indexed_df, "label", sizes, deficits, seed).select(
            "*", spot()
        )
    )

    # Request one extra neighbour, because each row matches itself.
    minority_sizes = {label: sizes[label] for label in deficits}
    knn_df = nearest_neighbours(
        base_df, indexed_df, minority_sizes, n_neighbours + 1, max_probes, rows_per_cell
    )
    candidates = expr(f"slice(array_remove(nearest.number, number), 1, {n_neighbours})")
    neighbour_index = candidates[
        random_index(F.size(candidates), seed, "neighbour", "label", "draw")
    ]
    pairs_df = (
        lookup_join(base_df, [knn_df], ["label", "spot"], "inner")
        .withColumn("number", neighbour_index)
        .drop("nearest")
    )

    neighbours_df = indexed_df.selectExpr(
        "label", "number", "id AS neighbour_id", "features AS ends"
    )
    synthetic_df = lookup_join(
        freeze(pairs_df), [neighbours_df], ["label", "number"], "inner"
    ).withColumns(
        {"synthetic": lit(True), "gap": random_fraction(seed, "gap", "label", "draw")}
    )
    synthetic_df = synthetic_df.withColumn(
        "features", expr("zip_with(features, ends, (x, z) -> x + gap * (z - x))")
    )
    return original_df.unionByName(select_columns(synthetic_df, original_df.columns))
