"""Title embeddings: the processed catalogue, title tokens, word vectors and synonyms.

Word vectors are trained with MLlib's distributed Word2Vec. The vocabulary and
its vectors form the model, which lives on the driver; everything per product
stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nested import decode_categories, evaluated, top_category
from ..functions.text import tokenize

VECTOR_SIZE = 16
MIN_COUNT = 100
SEED = 102


def processed_products(products: DataFrame) -> DataFrame:
    """Rows with a known non-empty top-level category; title 'unknown' when NULL or ''."""
    title = F.col("title")
    return (evaluated(products, category=top_category(decode_categories("categories"), empty_as_null=True))
            .where(F.col("category").isNotNull())
            .select("asin", F.when(title.isNull() | (title == ""), F.lit("unknown")).otherwise(title).alias("title"), "category"))


def title_tokens(processed: DataFrame) -> DataFrame:
    """Lower-cased titles split at single spaces (empty tokens kept) as ``titleArray``."""
    return processed.select("asin", tokenize("title").alias("titleArray"))


def title_vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens occurring at least ``min_count`` times, with their counts."""
    return (tokens.select(F.explode("titleArray").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


@dataclass
class TitleEmbedding:
    """A fitted word-vector model with the token table it was trained on.

    ``vocabulary_size`` is the number of words that reached the minimum count,
    ``frequent`` the three most frequent non-empty ones, and ``rows`` the number of token rows trained on.
    """

    tokens: DataFrame
    model: Word2VecModel | None
    vocabulary_size: int
    frequent: list[str]
    rows: int

    def word_vectors(self) -> DataFrame:
        """(word, vector as ARRAY<DOUBLE>) for every vocabulary word."""
        spark = self.tokens.sparkSession
        if self.model is None:
            return spark.createDataFrame([], "word string, vector array<double>")
        return self.model.getVectors().select("word", vector_to_array("vector").alias("vector"))

    def synonyms(self, words: list[str], k: int = 10) -> DataFrame:
        """Top ``k`` vocabulary words by cosine similarity to each query word, without the word itself.

        Unknown query words give no rows.
        """
        spark = self.tokens.sparkSession
        schema = "word string, rank int, synonym string, similarity double"
        frames = []
        if self.model is not None:
            known = {r.word for r in self.model.getVectors().where(F.col("word").isin(words))
                     .select("word").collect()}
            for w in words:
                if w in known:
                    syn = self.model.findSynonyms(w, k)
                    frames.append(syn.select(F.lit(w).alias("word"), F.col("word").alias("synonym"),
                                             F.col("similarity").cast("double").alias("similarity")))
        if not frames:
            return spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("similarity"), "synonym"))
        return out.select("word", rank.cast("int").alias("rank"), "synonym", "similarity")

    def title_table(self) -> DataFrame:
        """Per processed row: its tokens and its title vector."""
        if self.model is None:
            return self.tokens.select("asin", "titleArray",
                                      F.array_repeat(F.lit(0.0), VECTOR_SIZE).alias("titleVector"))
        return (self.model.transform(self.tokens)
                .select("asin", "titleArray", vector_to_array("titleVector").alias("titleVector")))

    def title_vectors(self) -> DataFrame:
        """Each row's title vector: the mean of its words' vectors (unknown words add zero)."""
        if self.model is None:
            return self.tokens.select("asin", F.array_repeat(F.lit(0.0), VECTOR_SIZE).alias("titleVector"))
        return (self.model.transform(self.tokens)
                .select("asin", vector_to_array("titleVector").alias("titleVector")))


def fit_title_embedding(tokens: DataFrame, vector_size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
                        seed: int = SEED, num_partitions: int | None = None) -> TitleEmbedding:
    """Fit Word2Vec on ``titleArray``; no model when no word reaches ``min_count``.

    Training runs in ``num_partitions`` tasks, by default as many as the cluster has cores.
    """
    num_partitions = num_partitions or tokens.sparkSession.sparkContext.defaultParallelism
    # The vocabulary count and the fit both pass over the tokens; keep them for
    # the duration of the fit only.
    staged = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = title_vocabulary(staged, min_count).count()
        rows = staged.count()
        if not size:
            return TitleEmbedding(tokens, None, 0, [], rows)
        w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, seed=seed, numPartitions=num_partitions,
                       inputCol="titleArray", outputCol="titleVector")
        return TitleEmbedding(tokens, w2v.fit(staged), size, frequent_words(staged, 3, min_count), rows)
    finally:
        staged.unpersist()


def frequent_words(tokens: DataFrame, n: int = 3, min_count: int = MIN_COUNT) -> list[str]:
    """The ``n`` most frequent non-empty vocabulary words, ties alphabetical."""
    vocab = title_vocabulary(tokens, min_count).where(F.col("word") != "")
    return [r.word for r in vocab.orderBy(F.desc("occurrences"), "word").limit(n).collect()]


SYNONYM_LIST = "array<struct<word:string,similarity:double>>"


def title_embedding_report(embedding: TitleEmbedding, words: list[str], k: int = 10) -> DataFrame:
    """count_total, size_vocabulary, and the top-k (word, similarity) synonyms of each query word.

    There are always three word fields; those without a word are NULL.
    Synonyms come from the model, which already sits on the driver; at most
    ``3 * k`` rows are gathered to build the report row.
    """
    if len(words) > 3:
        raise ValueError("the report has room for three query words")
    found = embedding.synonyms(words, k).collect() if words else []
    cols = {}
    for i, w in enumerate([*words, None, None, None][:3]):
        pairs = sorted((r.rank, r.synonym, r.similarity) for r in found if r.word == w)
        cols[f"word_{i}"] = F.lit(w).cast("string")
        cols[f"word_{i}_synonyms"] = (
            F.array(*[F.struct(F.lit(syn).alias("word"), F.lit(float(sim)).alias("similarity"))
                      for _, syn, sim in pairs]) if pairs else F.lit(None).cast(SYNONYM_LIST))
    spark = embedding.tokens.sparkSession
    counts = spark.createDataFrame([(embedding.rows, embedding.vocabulary_size)],
                                   "count_total bigint, size_vocabulary bigint")
    return counts.withColumns(cols)
