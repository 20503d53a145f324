"""Graph analytics on hashtag co-occurrence and actor-hashtag usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, inline, lit, struct

from feedmill.functions.text import hashtags
from feedmill.operators.cooccurrence import explode_distinct_sets, find_frequent_pairs
from feedmill.operators.graphs import (
    connected_components,
    hubs_and_authorities,
    pagerank,
)
from feedmill.operators.joins import lookup
from feedmill.operators.ranking import top_n
from feedmill.plans.common import HASHTAG_USES_SQL, explode_hashtags
from feedmill.sources.tables import read_table
from feedmill.storage import materialize

_PAIRS_SQL = f"""
uses AS MATERIALIZED ({HASHTAG_USES_SQL}),
totals AS MATERIALIZED (SELECT hashtag, count(*) AS n FROM uses GROUP BY hashtag),
pairs AS MATERIALIZED (
    SELECT p.*, a.n + b.n - together AS either
    FROM (
        SELECT a.hashtag, b.hashtag AS related, count(*) AS together
        FROM uses a JOIN uses b ON a.row_id = b.row_id AND a.hashtag <> b.hashtag GROUP BY ALL
    ) p JOIN totals a ON a.hashtag = p.hashtag JOIN totals b ON b.hashtag = p.related
)"""


def relate_hashtags(tweets: DataFrame, n: int = 5, min_together: int = 2) -> DataFrame:
    """Rank each hashtag's top ``n`` co-occurring hashtags by Jaccard similarity."""
    pairs = find_frequent_pairs(
        explode_distinct_sets(tweets, hashtags("text")), min_together, partners=n
    )
    both_directions = array(
        struct(col("item").alias("hashtag"), col("other").alias("related")),
        struct(col("other").alias("hashtag"), col("item").alias("related")),
    )
    similarity = (col("together") / col("either")).alias("similarity")
    directed_pairs = pairs.select(inline(both_directions), "together", similarity)
    ranked = top_n(directed_pairs, n, [desc("similarity"), "related"], ["hashtag"])
    return ranked.select("hashtag", "rank", "related", "together", "similarity")


def related_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most similar hashtags for each hashtag."""
    return relate_hashtags(read_table(spark, sf_dir, "tweets"))


RELATED_HASHTAGS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT hashtag,
       CAST(row_number() OVER (PARTITION BY hashtag ORDER BY together / either DESC, related)
            AS INT) AS rank,
       related, together, together / either AS similarity
FROM pairs WHERE together >= 2 QUALIFY rank <= 5"""


def group_hashtags(
    tweets: DataFrame, min_together: int = 2, one_in: int = 10
) -> DataFrame:
    """Group hashtags into communities, the connected components of the co-occurrence graph.

    Two hashtags share an edge if they co-occur in at least ``min_together`` tweets with a Jaccard
    similarity of at least ``1 / one_in``. A community is labeled with the hashtag that sorts first.
    """
    occurrences = explode_distinct_sets(tweets, hashtags("text"))
    pairs = find_frequent_pairs(occurrences, min_together, partners=0)
    edges = pairs.filter(col("together") * one_in >= col("either"))
    components = connected_components(edges, "item", "other").toDF("hashtag", "leader")
    vertices = occurrences.select(col("item").alias("hashtag")).distinct()
    labeled = vertices.join(components, "hashtag", "left")
    labeled = materialize(
        labeled.withColumn("leader", coalesce("leader", "hashtag")), "communities"
    )
    communities = labeled.groupBy("leader").agg(
        F.min("hashtag").alias("community"), count("*").alias("members")
    )
    return lookup(labeled, communities, "leader").drop("leader")


def hashtag_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hashtag's community and that community's size."""
    return group_hashtags(read_table(spark, sf_dir, "tweets"))


HASHTAG_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_PAIRS_SQL},
reached(hashtag, other) AS (
    SELECT hashtag, hashtag FROM totals
    UNION
    SELECT r.hashtag, p.related FROM reached r JOIN pairs p ON p.hashtag = r.other
    WHERE together >= 2 AND 10 * together >= either
)
SELECT hashtag, min(other) AS community, count(*) AS members FROM reached GROUP BY hashtag"""


def rank_hashtags(tweets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each hashtag's centrality in the co-occurrence graph using weighted PageRank."""
    scores = pagerank(explode_distinct_sets(tweets, hashtags("text")), iterations)
    return scores.withColumnRenamed("item", "hashtag")


def hashtag_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hashtag's PageRank after 20 iterations."""
    return rank_hashtags(read_table(spark, sf_dir, "tweets"))


_RANK_STEPS_SQL = ",".join(f"""
rank_{step + 1} AS MATERIALIZED (
    SELECT hashtag, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
        SELECT coalesce(sum(score), 0) FROM rank_{step} ANTI JOIN shares USING (hashtag)
    )) / count(*) OVER () AS score
    FROM totals LEFT JOIN (
        SELECT related AS hashtag, sum(score * share) AS received
        FROM shares JOIN rank_{step} USING (hashtag) GROUP BY related
    ) USING (hashtag)
)""" for step in range(20))

HASHTAG_RANK_SQL = f"""
WITH {_PAIRS_SQL},
shares AS MATERIALIZED (
    SELECT *, together / sum(together) OVER (PARTITION BY hashtag) AS share FROM pairs
),
rank_0 AS MATERIALIZED (SELECT hashtag, 1 / count(*) OVER () AS score FROM totals),
{_RANK_STEPS_SQL}
SELECT * FROM rank_20"""


def score_hubs(tweets: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS scores with actors as hubs and the hashtags they use as authorities."""

    def label_scores(scores: DataFrame, kind: str) -> DataFrame:
        return scores.select(lit(kind).alias("kind"), col(kind).alias("name"), "score")

    edges = explode_hashtags(tweets.dropna(subset="actor"), "actor")
    actor_scores, hashtag_scores = hubs_and_authorities(
        edges, "actor", "hashtag", iterations
    )
    return label_scores(actor_scores, "actor").unionByName(
        label_scores(hashtag_scores, "hashtag")
    )


def actor_hub_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actor hub scores and hashtag authority scores after ten HITS iterations."""
    return score_hubs(read_table(spark, sf_dir, "tweets"))


_HUB_STEPS_SQL = ",".join(
    f"""
{side}_{step + 1} AS MATERIALIZED (
    SELECT {side}, sum(score) / sum(sum(score)) OVER () AS score
    FROM links JOIN {other}_{step + offset} USING ({other}) GROUP BY {side}
)"""
    for step in range(10)
    for side, other, offset in (("hashtag", "actor", 0), ("actor", "hashtag", 1))
)

ACTOR_HUB_SCORES_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT actor, hashtag FROM ({HASHTAG_USES_SQL}) WHERE actor IS NOT NULL
),
actor_0 AS (SELECT DISTINCT actor, CAST(1 AS DOUBLE) AS score FROM links),
{_HUB_STEPS_SQL}
SELECT 'actor' AS kind, actor AS name, score FROM actor_10
UNION ALL SELECT 'hashtag', hashtag, score FROM hashtag_10"""
