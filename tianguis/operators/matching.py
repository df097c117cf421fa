"""Match product cards to catalog products by the words of their titles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import identity
from tianguis.operators import cards as card_ops
from tianguis.session import stored

# Titles of one key that are compared in one task.  More are cut into blocks, and every block of
# cards meets every block of the catalog.
BLOCK_TITLES = 1_000

# Titles with at most so many choices of words to look up find each other by these, without pairs.
MOST_CHOICES = 128


def title_words(title: Column) -> Column:
    """Sorted distinct words of a lower-cased title: runs of letters, marks and digits."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))))


def _title_digest(words: Column) -> Column:
    """16 bytes that tell titles apart and keep the rows that are dealt out by title short."""
    return F.substring(F.unhex(F.sha2(words, 256)), 1, 16)


def _left_out(size: int, min_similarity: float) -> int:
    """How many words of a title of this size may be missing from a similar one."""
    # The small constant keeps a product such as 0.2 * 5 from being rounded to the word before.
    return math.floor(size * (1 - min_similarity) + 1e-9)


def _longest_short_title(min_similarity: float) -> int:
    """Words of the longest titles that have no more than ``MOST_CHOICES`` choices of words."""
    choices = lambda size: sum(math.comb(size, k) for k in range(_left_out(size, min_similarity) + 1))
    return max(size for size in range(1, MOST_CHOICES) if choices(size) <= MOST_CHOICES)


def _word_choices(titles: DataFrame, min_similarity: float, longest: int) -> DataFrame:
    """One row per title and choice of its words that could be all it shares with a similar title.

    ``a`` and ``b`` are the same for the same words: the hashes of the chosen words, combined by XOR.  A
    choice with one word less is made by taking out a word after the last one taken out.
    """
    without = lambda key, word: [key[part].bitwiseXOR(word[part]).alias(part) for part in ("a", "b")]
    hashed = titles.withColumn("size", F.size("words")).withColumn("hashes", F.transform(
        "words", lambda word: F.struct(F.xxhash64(word).alias("a"), F.xxhash64(F.lit(1), word).alias("b"))))
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    chosen = hashed.withColumn("without_0", F.array(F.struct(
        F.lit(0).alias("next"), F.aggregate("hashes", nothing, lambda key, word: F.struct(*without(key, word))).alias("key"))))
    most = _left_out(longest, min_similarity)
    for k in range(1, most + 1):
        fewest = next(size for size in range(1, longest + 1) if _left_out(size, min_similarity) >= k)
        chosen = chosen.withColumn(f"without_{k}", F.when(F.col("size") >= fewest, F.flatten(F.transform(
            f"without_{k - 1}", lambda choice: F.transform(
                F.slice("hashes", choice["next"] + 1, F.col("size")),
                lambda word, step: F.struct((choice["next"] + step + 1).alias("next"), F.struct(*without(choice["key"], word)).alias("key")))))))
    return chosen.select(*titles.columns, "size", F.posexplode(F.array(*[f"without_{k}" for k in range(most + 1)])).alias("missing", "choices")) \
        .select(*titles.columns, "size", (F.col("size") - F.col("missing")).alias("shared"), F.inline("choices.key"))


def _similar_short_titles(seekers: DataFrame, catalog: DataFrame, min_similarity: float, longest: int) -> DataFrame:
    """``title_id, product_id, similarity``: for every choice of a title's words, the best catalog title that has them all.

    Of the catalog titles with the same chosen words, the shortest is the most similar one, so one
    per choice is enough and the work grows with the titles, not with their pairs.  The choice of
    all words that two titles share gives their similarity; smaller choices give less.
    """
    short = lambda titles: _word_choices(titles.filter(F.size("words") <= longest), min_similarity, longest)
    best = short(catalog.select("words", "product_id")).groupBy("a", "b").agg(F.min(F.struct("size", "product_id")).alias("best"))
    return short(seekers.select("title_id", "words")).join(best, ["a", "b"]).select(
        "title_id", "best.product_id", (F.col("shared") / (F.col("size") + F.col("best.size") - F.col("shared"))).alias("similarity")) \
        .filter(F.col("similarity") >= min_similarity)


def _word_groups(titles: DataFrame, min_similarity: float, longest: int) -> DataFrame:
    """Keys by which similar titles find each other: a group of rare words and both sizes.

    Only pairs in which a title has more than ``longest`` words get keys.

    Similar titles of ``n`` and ``m`` words share at least ``s = t / (1 + t) * (n + m)`` of them,
    rounded up, where ``t`` is the least similarity.  With words in one global order, rarest
    first, any ``g`` of the shared words that come first are among the first ``n - s + g`` words
    of one title and the first ``m - s + g`` of the other.  Different titles that are similar
    share at least ``t / (1 - t)`` words, so groups have that size, or four where it is larger.
    Long titles have many groups of four, so they find each other by groups of two or by single words.
    """
    t = min_similarity
    # The small constants keep a product such as 0.8 * 5 from being rounded to the next word.
    most = 4 if t >= 0.8 else min(4, max(1, math.ceil(t / (1 - t) - 1e-9)))
    words = titles.select("title_id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ordered = words.join(counts, "word").groupBy("title_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
    n, m = F.size("words"), F.col("other_size")
    shared = F.ceil((n + m) * F.lit(t / (1 + t)) - F.lit(1e-9)).cast("int")
    # Where all words have to be shared the titles are equal, and equal titles need no search.
    both = F.size("words") + F.col("other_size")
    size = F.least(F.lit(most), F.when(both <= 40, 4).when(both <= 80, 2).otherwise(1))
    sized = ordered.withColumn("other_size", F.explode(F.sequence(
        F.ceil(n * F.lit(t) - F.lit(1e-9)).cast("int"), F.floor(n / F.lit(t) + F.lit(1e-9)).cast("int")))) \
        .filter(((shared < n) | (shared < m)) & (F.greatest(n, m) > longest)) \
        .select("title_id", n.alias("size"), "other_size", size.alias("group_size"),
                F.slice("words", 1, n - shared + size).alias("rare"))
    groups = F.transform("rare", lambda word, at: F.struct(at.alias("at"), F.xxhash64(word).alias("key")))
    for k in range(1, most):
        groups = F.when(F.col("group_size") <= k, groups).otherwise(F.flatten(F.transform(groups, lambda group: F.transform(
            F.slice("rare", group["at"] + 2, F.size("rare")),
            lambda word, step: F.struct((group["at"] + 1 + step).alias("at"), F.xxhash64(group["key"], word).alias("key"))))))
    return sized.select("title_id", "size", "other_size", F.explode(groups).alias("group")) \
        .select("title_id", "size", "other_size", "group.key")


def _in_blocks(seekers: DataFrame, catalog: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with block numbers to join by as well, so that no task compares a large key alone.

    Each row belongs to one block of its side and is repeated for every block of the other one.
    """
    blocks = lambda rows, name: rows.groupBy(*on).agg(F.ceil(F.count("*") / BLOCK_TITLES).cast("int").alias(name))
    counts = stored(blocks(seekers, "seeker_blocks").join(blocks(catalog, "catalog_blocks"), on), "blocks")
    own = lambda count: F.pmod(F.xxhash64("title_id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    return (seekers.join(counts, on).select(*on, "title_id", own("seeker_blocks").alias("seeker_block"),
                                            each("catalog_blocks").alias("catalog_block")),
            catalog.join(counts, on).select(*on, "title_id", each("seeker_blocks").alias("seeker_block"),
                                            own("catalog_blocks").alias("catalog_block")))


def _similar_long_titles(seekers: DataFrame, catalog: DataFrame, min_similarity: float, longest: int) -> DataFrame:
    """``title_id, product_id, similarity`` of similar titles of which one has more than ``longest`` words."""
    # A title that is similar to such a long one has at least this many words itself.
    long = F.size("words") >= math.ceil((longest + 1) * min_similarity - 1e-9)
    titles = stored(seekers.select("title_id", "words", F.lit(None).cast("string").alias("product_id"))
                    .unionByName(catalog.select("title_id", "words", "product_id")).filter(long), "long-titles")
    keyed = stored(_word_groups(titles, min_similarity, longest).join(
        titles.select("title_id", F.col("product_id").isNotNull().alias("offers")), "title_id"), "title-keys")
    mine = ["key", "size", "other_size"]
    seeking = keyed.filter("NOT offers").select(*mine, "title_id")
    offered = keyed.filter("offers").select("key", F.col("other_size").alias("size"), F.col("size").alias("other_size"), "title_id")
    seeking, offered = _in_blocks(seeking, offered, mine)
    mine = [*mine, "seeker_block", "catalog_block"]
    seeking = seeking.join(titles.select("title_id", "words"), "title_id").select(*mine, "title_id", "words")
    offered = offered.join(titles.select("title_id", F.col("words").alias("other"), "product_id"), "title_id").drop("title_id")
    shared = F.size(F.array_intersect("words", "other"))
    both = F.size("words") + F.size("other")
    # This test reads the shared words once; only titles that pass it get their exact similarity.
    close = shared * (1 + min_similarity) >= both * min_similarity - 1e-6
    return seeking.join(offered, mine).filter(close) \
        .select("title_id", "product_id", (shared / (both - shared)).alias("similarity")) \
        .filter(F.col("similarity") >= min_similarity)


def similar_titles(titles: DataFrame, min_similarity: float) -> DataFrame:
    """``title_id, product_id, similarity`` of the best catalog title of every other title.

    ``titles`` has one row per distinct word list: ``title_id``, ``words``, ``product_id`` (smallest
    product with that title, null if none) and ``wanted`` (a card without a product has it).
    """
    same = titles.filter("wanted AND product_id IS NOT NULL").select(
        "title_id", "product_id", F.lit(1.0).alias("similarity"))
    seekers, catalog = titles.filter("wanted AND product_id IS NULL"), titles.filter("product_id IS NOT NULL")
    longest = _longest_short_title(min_similarity)
    found = _similar_short_titles(seekers, catalog, min_similarity, longest).unionByName(
        _similar_long_titles(seekers, catalog, min_similarity, longest))
    best = F.min(F.struct((-F.col("similarity")).alias("minus"), F.col("product_id"))).alias("b")
    return same.unionByName(found.groupBy("title_id").agg(best).select(
        "title_id", "b.product_id", (-F.col("b.minus")).alias("similarity")))


def match_catalog_products(raw: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Cards without a catalog product, with the product whose title is most similar.

    Similarity is the share of common words among all words of two titles.  Cards are reduced to
    distinct titles first, so a title that many cards repeat is looked up once.  Titles of usual
    length find the best product by the words they share, without being compared in pairs.  Long
    titles are compared when they share a group of rare words.  Neither misses a match.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    cards = identity.add_listing_ids(card_ops.dedup_cards(raw, values=["title"]).select("seed", "permalink", "title"), "permalink") \
        .select("seed", "permalink", "product_id", F.array_join(title_words(F.col("title")), " ").alias("words"))
    cards = stored(cards.filter("words <> ''"), "titled-cards")
    seeks = F.col("product_id").isNull() & (F.col("permalink") != "")
    titles = cards.groupBy("words").agg(F.min("product_id").alias("product_id"), F.max(seeks).alias("wanted"))
    # Every choice of words carries the number of its title, which is shorter than a digest.
    titles = stored(titles.select(F.monotonically_increasing_id().alias("title_id"), F.split("words", " ").alias("words"),
                                  _title_digest(F.col("words")).alias("digest"), "product_id", "wanted"), "titles")
    matched = similar_titles(titles.drop("digest"), min_similarity).join(titles.select("title_id", "digest"), "title_id")
    return cards.filter(seeks).select("seed", "permalink", _title_digest(F.col("words")).alias("digest")).join(matched, "digest") \
        .select("seed", "permalink", "product_id", "similarity")
