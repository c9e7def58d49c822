"""Assignment of photos to slots without replacement.

Every class has the same grid of slots, ordered by region code, season code and replicate. Slots are filled in
that order until the class runs out of photos. A slot's grid coordinates are computed from its position, which
avoids materializing and joining the grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.functions.naming import sample_image_path
from fieldfuse.functions.numeric import all_of, integer_divide
from fieldfuse.operators.ranking import ordered_positions, shuffled_positions
from fieldfuse.vocabulary import SAMPLE_KINDS, Vocabulary

DEFAULT_REPLICATES = 20


def shuffle_photos(photos: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each photo's `path`, `label`, random `position` within its class, and the class size as `pool`."""
    return shuffled_positions(
        photos.select("path", "label"), ["label"], "path", seed, "photos"
    )


def fill_slots(
    photos: DataFrame,
    vocabulary: Vocabulary,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per filled slot, with a random photo of its class as `source_path`.

    `sample_id` numbers the slots of all classes by region, season, class and replicate.
    """
    _check_replicates(replicates)
    slot_index = col("position") - 1
    assigned = (
        shuffle_photos(photos, seed)
        .filter(slot_index < n_combinations(vocabulary) * replicates)
        .select(
            col("path").alias("source_path"),
            "label",
            integer_divide(slot_index, replicates).alias("combination"),
            (slot_index % replicates + 1).alias("replicate"),
        )
    )
    group_index = col("combination") * vocabulary.n_classes + vocabulary.encode(
        "class", "label"
    )
    slots = assigned.withColumn(
        "sample_id", group_index * replicates + col("replicate")
    )
    return _with_image_path(_with_region_and_season(slots, vocabulary))


def expand_grid(
    photos: DataFrame, vocabulary: Vocabulary, replicates: int = DEFAULT_REPLICATES
) -> DataFrame:
    """Return every slot of the classes that have photos, with its `image_path` and a `filled` flag."""
    coverage = slot_coverage(photos, vocabulary, replicates)
    slots = coverage.withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
    is_filled = (col("replicate") <= col("n_filled")).alias("filled")
    return _with_image_path(slots).select(
        "image_path", "label", "region", "season", "replicate", is_filled
    )


def slot_coverage(
    photos: DataFrame, vocabulary: Vocabulary, replicates: int = DEFAULT_REPLICATES
) -> DataFrame:
    """Count filled slots, dropped slots and remaining photos per class, region and season."""
    _check_replicates(replicates)
    class_sizes = photos.groupBy("label").agg(count("*").alias("pool"))
    combinations = sequence(lit(0), lit(n_combinations(vocabulary) - 1))
    grid = class_sizes.withColumn("combination", explode(combinations))
    n_available = greatest(
        col("pool") - col("combination").cast("bigint") * replicates, lit(0)
    )
    n_filled = least(n_available, lit(replicates)).cast("int")
    slot_counts = grid.withColumns(
        {
            "n_filled": n_filled,
            "n_dropped": replicates - n_filled,
            "n_left": n_available - n_filled,
        }
    )
    decoded = _with_region_and_season(slot_counts, vocabulary)
    return decoded.select(
        "label", "region", "season", "pool", "n_filled", "n_dropped", "n_left"
    )


def min_replicates_for_all_photos(photos: DataFrame, vocabulary: Vocabulary) -> int:
    """Return the minimum number of replicates that gives every photo of the largest class a slot."""
    max_class_size = photos.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    return -(-max_class_size // n_combinations(vocabulary))


def assign_photos(
    samples: DataFrame,
    photos: DataFrame,
    vocabulary: Vocabulary,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Use existing climate records as the slots, and assign each a distinct photo as `source_path`.

    `slot` numbers the records of a class by region, season and `sample_id`. Records with out-of-vocabulary terms
    get no slot, and records left unmatched once the photos run out are dropped.
    """
    valid = samples.filter(
        all_of(
            vocabulary.knows(SAMPLE_KINDS[name], name)
            for name in ("label", "region", "season")
        )
    )
    slots = ordered_positions(
        valid, ["label"], "sample_id", section=_region_season_index(vocabulary)
    )
    shuffled_photos = shuffle_photos(photos, seed).select(
        "label", "position", col("path").alias("source_path")
    )
    assigned = slots.join(shuffled_photos, ["label", "position"])
    return assigned.select(
        *samples.columns, col("position").alias("slot"), "source_path"
    )


def n_combinations(vocabulary: Vocabulary) -> int:
    return len(vocabulary.terms["region"]) * len(vocabulary.terms["season"])


def _region_season_index(vocabulary: Vocabulary) -> Column:
    n_seasons = len(vocabulary.terms["season"])
    return vocabulary.encode("region", "region") * n_seasons + vocabulary.encode(
        "season", "season"
    )


def _with_region_and_season(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    combination = col("combination")
    n_seasons = len(vocabulary.terms["season"])
    return df.withColumns(
        {
            "region": vocabulary.decode(
                "region", integer_divide(combination, n_seasons).cast("int")
            ),
            "season": vocabulary.decode(
                "season", (combination % n_seasons).cast("int")
            ),
        }
    ).drop("combination")


def _with_image_path(slots: DataFrame) -> DataFrame:
    path_cols = (col(name) for name in ("label", "region", "season", "replicate"))
    return slots.withColumn("image_path", sample_image_path(*path_cols))


def _check_replicates(replicates: int) -> None:
    if replicates < 1:
        raise ValueError("there must be at least one replicate")
