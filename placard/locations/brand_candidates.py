"""Generate candidate pairs for brand matching. A *sign* is a distinct combination of clean name and cuisine.

Signs are blocked by name, single-character deletion key, each word shared by multiple names, phone, address, and
phone or address combined with a shared word. Within a block, each sign is paired with the most frequent sign and
with its alphabetical neighbours, so any block yields at most two pairs per member. All pairs are scored by the
model. Signs are identified by their alphabetical row number, which is much cheaper to shuffle than their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    map_contains_key,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from placard.locations.names import most_frequent
from placard.operators.counts import count_by
from placard.operators.edit_distance import with_deletion_keys
from placard.operators.joins import join_on
from placard.operators.numbering import consecutive_pairs, number_rows
from placard.runtime.scratch import materialize

SAME_NAME = "same name"
CONTACT_FIELDS = ("phone", "address")
MATCH_FIELDS = ("cuisine", *CONTACT_FIELDS)
_MAX_EDITS = 3
_LETTERS_PER_EDIT = 4


def build_name_stats(locations: DataFrame) -> DataFrame:
    """Return each ``label`` with its ``sign`` id, location count and non-null ``MATCH_FIELDS`` counts (``known``).

    ``words`` maps each word in the name to the number of distinct names containing it.
    A word like PIZZA predicts the cuisine, so matching on both is little more evidence than matching on one.
    ``cuisine_chance`` is the fraction of other signs with this sign's most predictive word that share its cuisine.
    """
    named_locations = locations.filter(isnotnull("label")).groupBy(
        "label", "clean_name", "cuisine"
    )
    non_null_counts = array(*map(count, MATCH_FIELDS)).alias("known")
    label_stats = named_locations.agg(
        count("*").alias("location_count"),
        F.min("camis").alias("first_camis"),
        non_null_counts,
    )
    signs = number_rows(label_stats, "sign", order=["label"])

    words = signs.withColumn("word", explode(array_distinct(split("clean_name", " "))))
    name_counts = words.groupBy("word").agg(count_distinct("clean_name").alias("names"))
    word_cuisine_counts = join_on(
        count_by(words, "word", "cuisine"), name_counts, ["word"]
    )
    words_with_counts = join_on(words, word_cuisine_counts, ["word", "cuisine"])
    word_stats = words_with_counts.groupBy("sign").agg(
        map_from_entries(collect_list(struct("word", "names"))).alias("words"),
        F.max(try_divide(col("count") - 2, col("names") - 1)).alias("cuisine_chance"),
    )
    return materialize(signs.drop("cuisine").join(word_stats, "sign"))


def _assign_blocking_keys(name_stats: DataFrame, contacts: DataFrame) -> DataFrame:
    member_columns = ["sign", "location_count"]
    shared_words = map_keys(
        map_filter("words", lambda word, name_count: name_count > 1)
    )
    by_name = name_stats.select(
        *member_columns, lit("name").alias("field"), xxhash64("clean_name").alias("key")
    )
    by_word = name_stats.withColumn("word", explode(shared_words)).select(
        *member_columns, lit("word"), xxhash64("word")
    )

    names_without_spaces = name_stats.select(
        *member_columns, replace("clean_name", lit(" ")).alias("letters")
    )
    by_spelling = with_deletion_keys(names_without_spaces, "letters").select(
        *member_columns, lit("spelling"), xxhash64("key")
    )

    contact_words = join_on(contacts, name_stats, ["sign"]).withColumn(
        "word", explode(array_append(shared_words, ""))
    )
    by_contact = contact_words.select(
        *member_columns, "field", xxhash64("value", "word")
    )
    return by_name.union(by_word).union(by_spelling).union(by_contact)


def _pair_within_blocks(block_members: DataFrame) -> DataFrame:
    """Return pairs of a ``variant`` and a more frequent ``main`` sign, with the ``fields`` they were blocked on."""
    representative = struct(
        most_frequent("sign").alias("sign"),
        F.max("location_count").alias("location_count"),
    ).alias("next")
    blocks = (
        block_members.groupBy("field", "key")
        .agg(representative, count("*").alias("size"))
        .filter(col("size") > 1)
    )
    representative_pairs = materialize(
        join_on(block_members, blocks.hint("merge"), ["field", "key"])
    )
    adjacent_pairs = consecutive_pairs(
        representative_pairs.drop("next", "size"),
        order=["sign"],
        group=["field", "key"],
    )

    def assign_pair_roles(pairs: DataFrame) -> DataFrame:
        sort_keys = [
            struct((-col(f"{prefix}location_count")).alias("rank"), f"{prefix}sign")
            for prefix in ("", "next.")
        ]
        return pairs.select(
            greatest(*sort_keys).sign.alias("variant"),
            least(*sort_keys).sign.alias("main"),
            "field",
        )

    candidates = (
        assign_pair_roles(representative_pairs)
        .union(assign_pair_roles(adjacent_pairs))
        .filter(col("variant") != col("main"))
    )
    return candidates.groupBy("variant", "main").agg(
        collect_set("field").alias("fields")
    )


def _name_match_prior(main: Column, n_signs: int) -> Column:
    """Estimate the same-name match prior from the main sign's location count and the expected name collisions."""
    expected_collisions = aggregate(
        map_values(main.words),
        lit(float(n_signs)),
        lambda acc, name_count: acc * (name_count - 0.5) / n_signs,
    )
    return main.location_count / (
        main.location_count + expected_collisions + 1 / max(n_signs, 1)
    )


def generate_candidate_pairs(name_stats: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return ``variant`` and ``main`` sign pairs with their similarity type (``resemblance``) and ``strength``.

    Strength ranges from 0 to 1. For word overlap, it is the fraction of the main name covered by the shared words,
    divided by the number of other names containing the rarest one. ``comparable`` flags which ``MATCH_FIELDS`` are
    populated for both signs.
    """
    pairs = _pair_within_blocks(_assign_blocking_keys(name_stats, contacts))
    has_values = transform("known", lambda non_null_count: non_null_count > 0).alias(
        "has"
    )
    for role, extra_column in (
        ("main", "location_count"),
        ("variant", "cuisine_chance"),
    ):
        features = struct("clean_name", "words", has_values, extra_column).alias(
            f"of_{role}"
        )
        pairs = join_on(
            pairs, name_stats.select(col("sign").alias(role), features), [role]
        )
    variant = col("of_variant")
    main = col("of_main")

    shared_words = map_filter(
        main.words, lambda word, name_count: map_contains_key(variant.words, word)
    )
    other_name_count = array_min(map_values(shared_words)) - 1
    main_length, shared_length = (
        length(array_join(map_keys(words), "")) for words in (main.words, shared_words)
    )
    # Scale the edit threshold by the differing words only, so ROYAL PIZZA is not treated as a typo of ROSA PIZZA.
    edit_distance = levenshtein(variant.clean_name, main.clean_name, _MAX_EDITS)
    is_spelling_variant = (edit_distance > 0) & (
        edit_distance * _LETTERS_PER_EDIT <= main_length - shared_length + 1
    )

    def build_similarity(similarity_type: Column, strength: Column) -> Column:
        return struct(
            similarity_type.alias("resemblance"),
            strength.cast("double").alias("strength"),
        )

    similarity = (
        when(
            edit_distance == 0,
            build_similarity(
                lit(SAME_NAME), _name_match_prior(main, name_stats.count())
            ),
        )
        .when(
            is_spelling_variant,
            build_similarity(format_string("%d edits", edit_distance), lit(1)),
        )
        .when(
            other_name_count > 0,
            build_similarity(
                lit("word"), shared_length / main_length / other_name_count
            ),
        )
        .otherwise(build_similarity(array_join(sort_array("fields"), " and "), lit(1)))
    )
    comparable = zip_with(
        variant.has, main.has, lambda left, right: left & right
    ).alias("comparable")
    candidates = pairs.select(
        "variant",
        "main",
        "of_variant.cuisine_chance",
        comparable,
        inline(array(similarity)),
    )
    return materialize(candidates)
