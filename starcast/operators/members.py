"""Unpivot users and movies into one entity table, so that a single aggregation covers both."""

from pyspark.sql import DataFrame

from starcast.functions.sql import array, named_columns, struct
from starcast.operators.lookup import Dimension
from starcast.sources.scratch import checkpoint_with_aggregates
from starcast.sources.sizes import Size

ENTITY_KINDS = ("user", "movie")


def unpivot_entities(ratings: DataFrame) -> DataFrame:
    """Return two rows per rating, with ``kind`` and ``id`` identifying its user and its movie respectively."""
    entity_structs = array(
        struct(kind=f"'{kind}'", id=f"{kind}_id") for kind in ENTITY_KINDS
    )
    return ratings.selectExpr("*", f"inline({entity_structs})")


def aggregate_by_entity(ratings: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate ratings per user and per movie in one scan and one shuffle."""
    return (
        unpivot_entities(ratings)
        .groupBy("kind", "id")
        .agg(*named_columns(**aggregates))
    )


def filter_by_kind(entities: DataFrame, kind: str, row_count: int) -> Dimension:
    """Return the entities of one kind as a dimension of ``row_count`` rows, keyed by ``user_id`` or ``movie_id``."""
    key = f"{kind}_id"
    filtered = (
        entities.where(f"kind = '{kind}'").drop("kind").withColumnRenamed("id", key)
    )
    return Dimension(filtered, (key,), Size(row_count))


def stage_by_kind(entities: DataFrame) -> tuple[Dimension, Dimension]:
    """Checkpoint an entity table with fixed-width values, and return its user and movie dimensions."""
    checkpointed, counts = checkpoint_with_aggregates(
        entities, **{k: f"count_if(kind = '{k}')" for k in ENTITY_KINDS}
    )
    return filter_by_kind(checkpointed, "user", counts["user"]), filter_by_kind(
        checkpointed, "movie", counts["movie"]
    )
