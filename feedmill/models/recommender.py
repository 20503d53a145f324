"""Topic-based recommendations, where a topic is a group of subjects used by the same actors.

Topics come from `feedmill.models.topics`, with actors as documents and subjects as words. Every
step is a join or an aggregation, and no actor-actor or subject-subject pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from feedmill.models.topics import TopicModel
from feedmill.operators.joins import lookup
from feedmill.operators.ranking import top_n
from feedmill.operators.running import number_rows
from feedmill.storage import materialize

NUM_TOPICS = 28

# Number of top topics per actor used to generate candidates.
TOPICS_PER_ACTOR = 3


def recommend(profiles: DataFrame, n: int, seed: int) -> DataFrame:
    """Return each actor's top ``n`` subjects by ``rank``, excluding those they have already used.

    Each topic contributes ``n`` more candidates than the actor has used, which guarantees ``n``
    unseen subjects as long as enough exist.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")
    interactions = profiles.select("actor", "subject").toDF("document", "word")
    model = TopicModel.train(interactions, NUM_TOPICS, seed)
    topic_subjects = number_rows(
        model.chances(), [desc("chance"), "word"], "place", keys=["topic"]
    )
    topic_subjects = materialize(topic_subjects, "offers")

    topic_weights = transform(
        "mix", lambda prob, i: struct(prob.alias("share"), i.alias("topic"))
    )
    top_topics = inline(
        F.slice(sort_array(topic_weights, asc=False), 1, TOPICS_PER_ACTOR)
    )
    candidate_keys = (
        model.mixes(interactions)
        .join(interactions.groupBy("document").count(), "document")
        .select("document", "count", top_topics)
        .withColumn("place", explode(sequence(lit(1), col("count") + n)))
    )
    scores = (
        lookup(
            candidate_keys, topic_subjects, "topic", "place", how="inner", costly=True
        )
        .groupBy("document", "word")
        .agg(F.sum(col("share") * col("chance")).alias("score"))
        .join(interactions, ["document", "word"], "left_anti")
    )
    ranked = top_n(scores, n, [desc("score"), "word"], ["document"])
    return ranked.select("document", "rank", "word").toDF("actor", "rank", "subject")
