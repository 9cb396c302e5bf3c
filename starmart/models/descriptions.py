"""Text mining of incident descriptions: type classification and detection of uncovered themes."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    split,
    sqrt,
    struct,
    substring_index,
    when,
)

from starmart.functions.text import clean_text, has_meaningful_text, words
from starmart.operators.lookups import broadcast_if_small, with_group_totals
from starmart.plans.incidents import reports, with_resolved_incident_type
from starmart.rules import NOT_APPLICABLE, UNKNOWN_ID
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint

_CLAUSE_BREAK = r"[\p{P}\p{S}\n]+"


def classify_incident_text(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: date = date(2025, 1, 1),
    vocabulary: int = 1 << 14,
) -> DataFrame:
    """Predict a type for each incident that has no known type or occurred on or after ``cutoff``.

    Trains Naive Bayes on the remaining incidents, with words hashed into ``vocabulary`` features.
    Term frequencies are binary, so repeated words in a long pasted log carry no extra weight.
    """
    source = open_source(spark, source)
    tokenized = with_resolved_incident_type(
        reports(source.table("novedad")), source
    ).select(
        "id_novedad",
        col("id_tipo_novedad").alias("actual_type"),
        words(col("text")).alias("words"),
        ((col("id_tipo_novedad") != UNKNOWN_ID) & (col("date") < cutoff)).alias(
            "is_example"
        ),
    )
    train_df = tokenized.filter("is_example")
    scoring_df = tokenized.filter(~col("is_example").eqNullSafe(True))
    predicted_type = lit(None)
    if not train_df.isEmpty():
        stages = [
            StringIndexer(inputCol="actual_type", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=vocabulary,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
        ]
        indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
        scoring_df = classifier.transform(hashing_tf.transform(scoring_df))
        predicted_type = lit(indexer.labels)[col("prediction").cast("int")]
    return scoring_df.select(
        "id_novedad",
        "actual_type",
        predicted_type.cast("bigint").alias("predicted_type"),
    )


def incident_text_themes(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_mentions: int = 5,
    catch_all: str = r"(?i)^otr[oa]s?\b",
    max_spread: float = 0.5,
) -> DataFrame:
    """Find recurring themes in incident descriptions and flag those that no incident type covers.

    A clause's theme is its content-word bigram with the highest support, which groups different
    phrasings of the same issue. Each service counts once per clause and type, even if reported
    repeatedly. Single words are never themes. Words distributed evenly across types are
    uninformative, so bigrams containing them are excluded.

    Args:
        min_mentions: Minimum number of mentions for a theme to be reported.
        catch_all: Regex matching the names of generic types. Unnamed types are also generic.
        max_spread: A word is a stop word if it effectively spans more than this fraction of types.

    Returns:
        One row per ``theme`` with its most common clause as ``example``, its ``mentions``, its most
        frequent specific type and that type's share, and the share with no specific type.
        ``lacks_type`` is true if the untyped share is at least half and significantly exceeds the
        closest type's share. It is possible that no theme is flagged.
    """
    mentions = checkpoint(_count_clause_mentions(open_source(spark, source), catch_all))
    themes = _extract_clause_themes(mentions, _find_stop_words(mentions, max_spread))
    theme_mentions = checkpoint(mentions.join(themes, "clause"))
    specific_type = col("specific_type")
    count = col("mentions")
    untyped_share_agg = F.sum(when(specific_type.isNull(), count).otherwise(0)) / F.sum(
        count
    )

    examples = theme_mentions.groupBy("theme").agg(
        min_by("clause", struct(-col("clause_mentions"), "clause")).alias("example")
    )
    type_counts = theme_mentions.groupBy("theme", specific_type).agg(
        F.sum(count).alias("mentions")
    )
    top_type_count = F.max(when(specific_type.isNull(), 0).otherwise(count))
    themes = type_counts.groupBy("theme").agg(
        F.sum(count).alias("mentions"),
        min_by(
            specific_type, struct(specific_type.isNull(), -count, specific_type)
        ).alias("closest_type"),
        (top_type_count / F.sum(count)).alias("closest_type_share"),
        untyped_share_agg.alias("untyped_share"),
    )
    untyped_share = col("untyped_share")
    closest_share = col("closest_type_share")
    is_significant = untyped_share - closest_share > 2 * sqrt(
        (untyped_share + closest_share) / count
    )
    recurring_themes = examples.join(themes.filter(count >= min_mentions), "theme")
    return recurring_themes.withColumn(
        "lacks_type", (untyped_share >= 0.5) & is_significant
    )


def _count_clause_mentions(source: Source, catch_all: str) -> DataFrame:
    """Count distinct services per clause and specific type (null if generic or unknown)."""
    type_name = clean_text(col("nombre"))
    specific_types = source.catalog("tipo_novedad").filter(
        (type_name != NOT_APPLICABLE) & ~type_name.rlike(catch_all)
    )
    incidents = reports(source.table("novedad")).join(
        specific_types.select(col("id").alias("specific_type")),
        col("id_tipo_novedad") == col("specific_type"),
        "left",
    )
    clauses = incidents.filter(has_meaningful_text(col("text"))).withColumn(
        "clause", explode(split("text", _CLAUSE_BREAK))
    )
    clauses = clauses.withColumn("clause", array_join(words(col("clause")), " "))
    distinct_mentions = clauses.select(
        "clause", "specific_type", "id_servicio"
    ).distinct()
    return distinct_mentions.groupBy("clause", "specific_type").agg(
        F.count("*").alias("mentions")
    )


def _find_stop_words(mentions: DataFrame, max_spread: float) -> DataFrame:
    """Return words with a similar frequency across most types, treating null as its own type."""
    typed_mentions = mentions.withColumn(
        "kind", coalesce("specific_type", lit(UNKNOWN_ID))
    )
    type_totals = broadcast_if_small(
        typed_mentions.groupBy("kind").agg(F.sum("mentions").alias("volume"))
    )
    by_word_and_type = typed_mentions.withColumn(
        "word", explode(split("clause", " "))
    ).groupBy("word", "kind")
    word_counts = by_word_and_type.agg(F.sum("mentions").alias("uses")).join(
        type_totals, "kind"
    )
    rate = col("uses") / col("volume")
    effective_type_counts = word_counts.groupBy("word").agg(
        (F.sum(rate) ** 2 / F.sum(rate**2)).alias("kinds")
    )
    is_stop_word = col("kinds") > max(max_spread * type_totals.count(), 1)
    return broadcast_if_small(effective_type_counts.filter(is_stop_word).select("word"))


def _extract_clause_themes(
    mentions: DataFrame, corpus_stop_words: DataFrame
) -> DataFrame:
    """Select each clause's highest-support bigram as its ``theme``, dropping clauses with none."""
    default_stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("spanish"))
    content_words = array_except(words(col("clause")), words(lit(default_stop_words)))
    clauses = mentions.groupBy("clause").agg(F.sum("mentions").alias("clause_mentions"))
    bigrams = NGram(n=2, inputCol="content", outputCol="pairs").transform(
        clauses.withColumn("content", content_words)
    )
    candidates = bigrams.select(
        "clause", "clause_mentions", explode("pairs").alias("theme")
    )
    for position in (1, -1):
        candidate_words = candidates.withColumn(
            "word", substring_index("theme", " ", position)
        )
        candidates = candidate_words.join(corpus_stop_words, "word", "left_anti").drop(
            "word"
        )
    support = F.sum("clause_mentions").alias("support")
    scored_candidates = with_group_totals(candidates, "theme", "clause", support)
    return scored_candidates.groupBy("clause", "clause_mentions").agg(
        min_by("theme", struct(-col("support"), "theme")).alias("theme")
    )
