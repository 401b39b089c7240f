"""Predict a document's relevance to a question, trained on assessors' relevance grades.

Lexical matching misses related wording: a search for "complaints" should find "never arrived", in any language. The
model has a weight for each (question word, document word) pair (Bai et al., "Supervised Semantic Indexing", 2009),
plus two for lexical overlap features, all fitted to the grades by ridge regression. The pairs are feature-hashed, so
model size does not grow with the corpus or the number of labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    pmod,
    transform,
)

from marketloop.functions.text import tokenize_text
from marketloop.models.learning import (
    NUM_WORD_FEATURES,
    PersistableTextModel,
    fit_without_summary,
    materialize_training_set,
)
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import top_n_per_group
from marketloop.operators.postings import SearchIndex
from marketloop.operators.probes import lookup_query_postings, lookup_query_terms
from marketloop.operators.ranking import RANK_DECIMALS
from marketloop.operators.retrieval import HITS_PER_QUESTION, idf_sql, top_hits
from marketloop.sources.scratch import materialize

CANDIDATES_PER_QUESTION = 30
NUM_PAIR_FEATURES = 1 << 17

# Only cue words form pair features: the most frequent words in the graded questions, above a minimum question count.
MAX_CUES, MIN_QUESTIONS_PER_CUE = 128, 3

# Ridge penalty, expressed as a number of candidates: a word pair seen about this often has its weight shrunk by half.
PRIOR_CANDIDATES = 30

# Lexical overlap features are quantized to counts on this scale, which leaves their weights almost unregularized.
SHARES, SHARE_STEPS = ("coverage", "lead"), 100


def retrieve_candidates(
    index: SearchIndex,
    questions: DataFrame,
    documents: DataFrame,
    depth: int = CANDIDATES_PER_QUESTION,
) -> DataFrame:
    """Return the top ``depth`` hits per question, ranked by ``search_rank``, with the model's input columns.

    These are ``asked`` and ``written`` (distinct question and document tokens), ``lead`` (relevance divided by the
    question's top score) and ``coverage`` (the fraction of question terms in the document, weighted by squared IDF).
    Token arrays are several times larger than the raw text, so tokenization is deferred until after the last join.
    """
    hits = top_hits(index, questions, depth).withColumnRenamed(
        "hit_rank", "search_rank"
    )
    query_terms = lookup_query_terms(index, questions)
    squared_idf_sql = f"pow({idf_sql(index)}, 2)"
    postings_by_doc = (
        lookup_query_postings(index, query_terms)
        .join(hits.select("id").distinct(), "id")
        .groupBy("id")
    )
    matched_terms = postings_by_doc.agg(
        expr("map_from_entries(collect_list(struct(term, least(tf, 1)))) AS held")
    )
    term_weights = expr(
        f"sort_array(collect_list(struct(term, {squared_idf_sql} AS rarity))) AS terms"
    )
    doc_texts = documents.select(
        "id", concat_ws(" ", "title", "content").alias("text")
    ).join(matched_terms, "id")
    question_terms = questions.select("call_id", "question").join(
        query_terms.groupBy("call_id").agg(term_weights), "call_id"
    )
    matched_weight_sql = "aggregate(terms, 0D, (total, x) -> total + x.rarity * nvl(try_element_at(held, x.term), 0))"
    normalized_hits = hits.withColumn(
        "lead", expr("relevance / max(relevance) OVER (PARTITION BY call_id)")
    )
    candidates = (
        lookup_join(normalized_hits, doc_texts, "id")
        .join(question_terms, "call_id")
        .select(
            "id",
            *hits.drop("id").columns,
            expr(
                f"{matched_weight_sql} / aggregate(terms, 0D, (total, x) -> total + x.rarity) AS coverage"
            ),
            "lead",
            array_distinct(tokenize_text("question")).alias("asked"),
            array_distinct(tokenize_text("text")).alias("written"),
        )
    )
    return materialize(candidates)


@dataclass(frozen=True)
class RelevanceModel(PersistableTextModel):
    """Reranker holding the question words used for pair features (``cues``) and, if grades varied, a regression."""

    REGRESSION = LinearRegressionModel

    cues: list[str]
    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls, graded_candidates: DataFrame, max_cues: int = MAX_CUES
    ) -> RelevanceModel:
        """Fit on :func:`retrieve_candidates` rows with a ``grade``. Without cues, only lexical overlap is used."""
        word_counts = (
            graded_candidates.filter("search_rank = 1")
            .select(explode("asked").alias("word"))
            .groupBy("word")
            .count()
        )
        frequent_words = word_counts.filter(
            col("count") >= MIN_QUESTIONS_PER_CUE
        ).orderBy(desc("count"), "word")
        cues = [row.word for row in frequent_words.take(max_cues)]
        examples = _build_features(graded_candidates, cues).selectExpr(
            "features", "double(grade) AS label"
        )
        examples, metrics = materialize_training_set(
            examples, varied=expr("min(label) < max(label)")
        )
        if not metrics["varied"]:
            return cls(cues, None)
        ridge = LinearRegression(
            regParam=PRIOR_CANDIDATES / metrics["size"],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(cues, fit_without_summary(ridge, examples))

    def rerank(
        self, candidates: DataFrame, limit: int = HITS_PER_QUESTION
    ) -> DataFrame:
        """Return the top ``limit`` :func:`retrieve_candidates` rows per question by ``expected_grade``, with ``hit_rank``.

        Ties are broken by ``search_rank``. Without a regression, ``expected_grade`` is null and search order is kept.
        """
        if self.regression is None:
            predictions = candidates.withColumn("prediction", lit(None).cast("double"))
        else:
            predictions = self.regression.transform(
                _build_features(candidates, self.cues)
            )
        scored = predictions.withColumn(
            "expected_grade", F.round("prediction", RANK_DECIMALS)
        )
        reranked = top_n_per_group(
            scored,
            "call_id",
            [desc("expected_grade"), "search_rank"],
            limit,
            "hit_rank",
        )
        return reranked.select(
            "call_id", "hit_rank", "id", "expected_grade", "search_rank", "relevance"
        )


def _build_features(candidates: DataFrame, cues: list[str]) -> DataFrame:
    """Add ``features``. Words are hashed before pairing, which bounds the number of pairs even for very long texts."""
    word_buckets = array_distinct(
        transform("written", lambda word: pmod(F.hash(word), lit(NUM_WORD_FEATURES)))
    )
    pair_inputs = candidates.withColumns(
        {
            "cues": array_intersect("asked", lit(cues).cast("array<string>")),
            "slots": word_buckets,
        }
    )
    pair_features = expr(
        "flatten(transform(cues, cue -> transform(slots, slot -> hash(cue, slot))))"
    )
    overlap_features = (
        expr(f"array_repeat(hash('{name}'), int(round({SHARE_STEPS} * {name})))")
        for name in SHARES
    )
    hashing_tf = HashingTF(
        inputCol="marks", outputCol="features", numFeatures=NUM_PAIR_FEATURES
    )
    return hashing_tf.transform(
        pair_inputs.withColumn("marks", concat(pair_features, *overlap_features))
    )
