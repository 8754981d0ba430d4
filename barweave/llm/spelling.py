"""Find spelling variants at edit distance one and map each to a much more frequent form.

A word is encoded as a binary vector with one dimension for the first a, one for the second a, and so on. One edit
changes at most two dimensions. When the dimensions are partitioned, words one edit apart therefore agree on all but
two parts, and enumerating every way to omit two parts gives them a common signature (Arasu, Ganti and Kaushik,
"Efficient exact set-similarity joins", 2006). An equi-join on the signatures followed by an edit distance check
then finds every pair.

Anagrams have the same vector, so some signature buckets are oversized. These are split by edit position: if the edit
is in the first half, both words share a suffix, and otherwise they share a prefix. Bisection continues until a bucket
is small or the edit position is known, so no pair is missed and bucket growth is bounded by the alphabet size.
"""

from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from barweave.llm.frames import (
    salted_lookup_join,
    named,
    materialize,
    text_of,
    exclude_names,
)
from barweave.session import SHUFFLE_PARTITIONS

# Body of a regex character class covering the ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

_HAMMING_DISTANCE = 2
_WORDS_PER_TASK = 100_000


def extract_words(
    documents: DataFrame,
    min_length: int = 1,
    letters: str = LETTERS,
    carry: tuple[str, ...] = (),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``carry`` columns and a ``word`` for each maximal run of at least ``min_length`` letters.

    A to Z are lowercased. Null and empty texts yield no words, texts are never truncated, and duplicate rows yield
    duplicate words.
    """
    passthrough_columns = exclude_names(carry, ["word"])
    matches = regexp_extract_all(
        text_of(text_column), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = documents.select(
        *map(named, passthrough_columns), explode(matches).alias("word")
    )
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_frequency_ratio: float = 5,
    num_parts: int = 6,
    bucket_size: int = 64,
    word_column: str = "word",
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` counts its neighbors: the other such words that differ by one inserted, deleted or replaced code point.
    The most frequent neighbor is its ``form``, with count ``form_n``, if that count is at least
    ``min_frequency_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form.

    Frequency ties go to the first neighbor in code-point order. Null words are ignored, words are never truncated,
    and every row counts as an occurrence. Other columns are ignored, and empty input produces empty output.
    ``num_parts`` and ``bucket_size`` affect only the query plan, not the result.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    words = occurrences.select(named(word_column).alias("word")).where(
        length("word") >= max(min_length, 1)
    )
    vocabulary = materialize(
        words.groupBy("word").agg(count("*").alias("n")).where(col("n") >= min_count)
    )

    pairs = find_single_edit_pairs(vocabulary, num_parts, bucket_size)
    symmetric_pairs = pairs.select(
        inline(array(_word_form_struct("a", "b"), _word_form_struct("b", "a")))
    )
    neighbors = symmetric_pairs.join(vocabulary.toDF("form", "form_n"), "form").groupBy(
        "word"
    )
    top_neighbors = neighbors.agg(
        count("*").alias("n_near"),
        F.min(struct(-col("form_n"), "form", "form_n")).alias("best"),
    )
    dominant_form = when(
        col("best.form_n") >= min_frequency_ratio * col("n"), col("best")
    )
    variants = (
        vocabulary.join(top_neighbors, "word", "left")
        .withColumn("best", dominant_form)
        .fillna({"n_near": 0})
    )
    variants = materialize(
        variants.select("word", "best.form", "n", "n_near", "best.form_n")
    )

    roots = _resolve_roots(
        variants.where(isnotnull("form")).select("word", col("form").alias("root"))
    )
    with_roots = variants.join(roots, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_single_edit_pairs(
    vocabulary: DataFrame, num_parts: int = 6, bucket_size: int = 64
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` at edit distance one from a table of distinct, non-empty ``word`` values."""
    if num_parts <= _HAMMING_DISTANCE:
        raise ValueError(f"Signatures need more than {_HAMMING_DISTANCE} parts")
    # Repartition explicitly: each word explodes into many signatures, so this narrow table's size understates the work.
    num_partitions = max(
        vocabulary.count() // _WORDS_PER_TASK,
        int(vocabulary.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    members = _generate_signatures(
        vocabulary.select("word").repartition(num_partitions, "word"), num_parts
    )
    members = materialize(members)
    split_buckets = _split_by_shorter_length
    pair_dfs = []
    while True:
        bucket_counts = materialize(
            members.groupBy("bucket").count().where(col("count") > 1)
        )
        candidates = materialize(
            salted_lookup_join(members, bucket_counts, "bucket", spread_by="word")
        )
        is_oversized = col("count") > bucket_size
        if "first" in candidates.columns:
            is_oversized &= col("stop") - col("first") > 1
        pair_dfs.append(
            materialize(_verified(candidates.where(~is_oversized), num_partitions))
        )
        if (oversized := candidates.where(is_oversized).drop("count")).isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        members = split_buckets(oversized)
        split_buckets = _bisect_buckets


def _generate_signatures(words: DataFrame, num_parts: int) -> DataFrame:
    """Return one row per word and ``bucket``, a hash of which parts are omitted and the word's dimensions in the rest."""
    word = col("word")

    def encode_letter(letter: Column) -> Column:
        letter_count = length(word) - length(replace(word, letter))
        return transform(
            sequence(lit(1), letter_count),
            lambda occurrence: xxhash64(letter, occurrence),
        )

    def hash_part(part: int) -> Column:
        part_dimensions = F.filter(
            "dimensions", lambda dimension: pmod(dimension, lit(num_parts)) == part
        )
        return xxhash64(part_dimensions).alias(f"part_{part}")

    dimensions = sort_array(
        flatten(transform(array_distinct(split(word, "")), encode_letter))
    )
    part_hashes = words.withColumn("dimensions", dimensions).select(
        word, *map(hash_part, range(num_parts))
    )
    subsets = enumerate(
        combinations(part_hashes.columns[1:], num_parts - _HAMMING_DISTANCE)
    )
    signatures = array(*(xxhash64(lit(index), *subset) for index, subset in subsets))
    return part_hashes.select(word, explode_outer(signatures).alias("bucket"))


def _split_by_shorter_length(members: DataFrame) -> DataFrame:
    """Perform the initial split: bucket by the ``length`` of a pair's shorter word, then bisect its full range.

    That length is the member's own length or one less, and the edit may be at any position.
    """
    shorter_length = explode(array(length("word"), length("word") - 1))
    full_range_columns = {
        "bucket": xxhash64("bucket", "length"),
        "first": lit(0),
        "stop": col("length"),
    }
    return _bisect_buckets(
        members.withColumn("length", shorter_length).withColumns(full_range_columns)
    )


def _bisect_buckets(members: DataFrame) -> DataFrame:
    """Bisect buckets whose pairs differ only between offsets ``first`` and ``stop`` of the shorter word."""
    midpoint = shiftright(col("first") + col("stop"), 1)

    def build_sub_bucket(start: Column, stop: Column) -> Column:
        prefix_and_suffix = left("word", start), right("word", col("length") - stop)
        bucket = xxhash64("bucket", start, stop, *prefix_and_suffix)
        return struct(bucket.alias("bucket"), start.alias("first"), stop.alias("stop"))

    sub_buckets = array(
        build_sub_bucket(col("first"), midpoint),
        build_sub_bucket(midpoint, col("stop")),
    )
    return members.select("word", "length", inline(sub_buckets))


def _verified(members: DataFrame, tasks: int) -> DataFrame:
    buckets = members.select("bucket", "word").repartition(tasks, "bucket")
    pairs = buckets.toDF("bucket", "a").join(
        buckets.toDF("bucket", "b").hint("merge"), "bucket"
    )
    return pairs.where((col("a") < col("b")) & (levenshtein("a", "b", 1) == 1)).select(
        "a", "b"
    )


def _word_form_struct(word_column: str, form_column: str) -> Column:
    return struct(col(word_column).alias("word"), col(form_column).alias("form"))


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer doubling. Chains are short because counts grow geometrically along them."""
    while True:
        joined = materialize(
            salted_lookup_join(
                links,
                links.toDF("root", "further"),
                "root",
                spread_by="word",
                how="left",
            )
        )
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.where(isnotnull("further")).isEmpty():
            return links
