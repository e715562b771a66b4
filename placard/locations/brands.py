"""Resolve locations into brands using unsupervised record linkage.

Locations with the same clean name and cuisine are grouped into one *sign*. The model decides whether a *variant*,
a sign similar to a more frequent *main* sign, belongs to the same brand. A fixed rule either fails to match
"ROSA PIZZERIA" to "ROSA PIZZA" or merges "LUNA CAFE" with "LUNE CAFE", so this module uses probabilistic record
linkage (Fellegi and Sunter, 1969) with weights learned from the data:

1. Use names with multiple locations to estimate how often locations of one brand agree on cuisine, phone number
   and address.
2. For each candidate pair, compute the likelihood ratio of the variant's field values under a match versus a
   non-match. Agreement on a rare value carries more weight than agreement on a common one.
3. Fit the match rate of each similarity type across all candidates by maximum likelihood.

An exact name match is scored as just another similarity type: a branch of a large chain still matches when its
cuisine is misclassified, while two independent restaurants that share only a common name stay separate.
"""

from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    lit,
    log,
    map_from_arrays,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from placard.functions.text import address_key, phone_number
from placard.locations.brand_candidates import (
    CONTACT_FIELDS,
    MATCH_FIELDS,
    SAME_NAME,
    generate_candidate_pairs,
    build_name_stats,
)
from placard.locations.names import most_frequent, with_clean_name
from placard.operators.components import with_component
from placard.operators.counts import count_by
from placard.operators.edit_distance import hash_if_long
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize

_MATCH_RATE_GRID = 1 / (1 + np.exp(-np.linspace(-12, 12, 241)))
# The prior match rate is 1 in 2 for similar names, and 1 in this many for pairs that only share contact details.
_CASES_PER_REAL_CONTACT = 200


def _sum_counts(counts: DataFrame, output_column: str, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("count").alias(output_column))


def _value_for_field(values: Column) -> Column:
    """Look up the element for the row's ``field`` in an array aligned with ``MATCH_FIELDS``."""
    return map_from_arrays(lit(list(MATCH_FIELDS)), values)[col("field")]


def _compute_value_frequencies(
    locations: DataFrame, name_stats: DataFrame
) -> DataFrame:
    """Return each sign's field values with their ``count``, non-null total (``known``) and ``overall`` frequency.

    ``is_shared`` is true if the value also occurs under another sign.
    """
    locations_with_sign = join_on(
        locations, name_stats.select("label", "sign", "known"), ["label"]
    )
    field_values = locations_with_sign.unpivot(
        ["sign", "clean_name", "known"], list(MATCH_FIELDS), "field", "value"
    ).dropna()
    non_null_count = _value_for_field(col("known")).alias("known")
    counts = materialize(
        count_by(field_values, "sign", "clean_name", "field", "value", non_null_count)
    )
    value_totals = _sum_counts(counts, "uses", "field", "value")
    field_totals = value_totals.groupBy("field").agg(
        F.sum("uses").alias("all_uses"), count("*").alias("values")
    )
    # Most phones and addresses occur once, so leave their totals out of the join and default to 1.
    counts_with_totals = join_on(
        counts, value_totals.where(col("uses") > 1), ["field", "value"], "left"
    ).fillna(1, ["uses"])
    # Smooth with a uniform distribution so that agreement on a rare value is not treated as a certain match.
    smoothed_frequency = (
        (col("uses") / col("all_uses") + 1 / col("values")) / 2
    ).alias("overall")
    is_shared = (col("uses") > col("count")).alias("is_shared")
    frequencies = materialize(
        join_on(counts_with_totals, broadcast(field_totals), ["field"]).select(
            *counts.columns, smoothed_frequency, is_shared
        )
    )
    delete_materialized(counts)
    return frequencies


def _estimate_excess_agreement_rates(frequencies: DataFrame) -> list[float]:
    """Estimate the above-chance agreement rate among same-name locations for each of ``MATCH_FIELDS``."""
    counts = _sum_counts(
        frequencies, "count", "clean_name", "field", "value", "overall"
    )
    counts_by_name = join_on(
        counts,
        _sum_counts(frequencies, "known", "clean_name", "field"),
        ["clean_name", "field"],
    )
    observed_agreement = (col("count") - 1) / (col("known") - 1)
    # Weight all names equally so that one large chain does not dominate the estimates.
    weight = col("count") / col("known")
    observed_excess, max_excess = (
        F.sum(weight * (agreement - col("overall")))
        for agreement in (observed_agreement, 1)
    )
    # A pseudocount of 0.5 per outcome keeps the rate away from 0 and 1, so no single field is conclusive.
    rate = (greatest(observed_excess, lit(0.0)) + 0.5) / (max_excess + 1)
    rates_by_field = dict(
        counts_by_name.where(col("known") > 1).groupBy("field").agg(rate).collect()
    )
    return [rates_by_field.get(field, 0.5) for field in MATCH_FIELDS]


def _with_log_likelihood_ratio(
    candidates: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Add ``evidence``, the log-likelihood ratio of the variant's field values averaged over its locations.

    Each field populated for both signs starts at its disagreement weight, and each shared value adds a gain on top.
    Values unique to one sign therefore never need joining, and a pair with no comparable fields scores zero.
    A phone or address that is the sole basis for a pair's similarity is excluded to avoid double counting.
    """
    agreement_rates = _estimate_excess_agreement_rates(frequencies)
    similarity_type = col("resemblance")
    shared_values = frequencies.where("is_shared")
    frequency = col("count") / col("known")
    variant_values = shared_values.select(
        col("sign").alias("variant"),
        "field",
        "value",
        frequency.alias("share_in_variant"),
    )
    main_values = shared_values.select(
        col("sign").alias("main"),
        "field",
        "value",
        frequency.alias("share_in_main"),
        "overall",
    )
    matching_values = (
        join_on(variant_values, candidates, ["variant"])
        .where(~similarity_type.contains(col("field")))
        .transform(join_on, main_values, ["main", "field", "value"])
    )
    agreement_rate = _value_for_field(lit(agreement_rates))
    chance_agreement = greatest(
        "overall", when(col("field") == "cuisine", col("cuisine_chance"))
    )
    gain = col("share_in_variant") * F.log1p(
        agreement_rate * col("share_in_main") / chance_agreement / (1 - agreement_rate)
    )
    gains = matching_values.groupBy("variant", "main").agg(F.sum(gain).alias("gain"))

    disagreement_weight = sum(
        when(
            col("comparable")[i] & ~similarity_type.contains(field), log1p(-rate)
        ).otherwise(0.0)
        for i, (field, rate) in enumerate(zip(MATCH_FIELDS, agreement_rates))
    )
    log_likelihood_ratio = (disagreement_weight + coalesce("gain", lit(0.0))).alias(
        "evidence"
    )
    candidates_with_gain = candidates.join(gains, ["variant", "main"], "left")
    return candidates_with_gain.select(
        "variant", "main", "resemblance", "strength", log_likelihood_ratio
    )


def _match_probability(candidates: DataFrame) -> Column:
    """Return the posterior match probability. The prior is ``strength`` times the similarity type's fitted rate."""
    # Both axes are on a log scale, so the histogram stays at a few thousand bins regardless of candidate count.
    bin_columns = [
        F.round(log("strength")).alias("log_strength"),
        (F.round(col("evidence") * 4) / 4).alias("evidence"),
    ]
    histogram = count_by(
        candidates.where(col("resemblance") != SAME_NAME), "resemblance", *bin_columns
    ).toPandas()
    match_rate = lit(1.0)
    for similarity_type, bins in histogram.groupby("resemblance"):
        priors = np.outer(_MATCH_RATE_GRID, np.exp(bins["log_strength"]))
        log_likelihood = (
            np.log1p(priors * np.expm1(bins["evidence"].to_numpy()))
            @ bins["count"].to_numpy()
        )
        prior_non_matches = (
            _CASES_PER_REAL_CONTACT - 1
            if any(field in similarity_type for field in CONTACT_FIELDS)
            else 1
        )
        fitted_rate = _MATCH_RATE_GRID[
            np.argmax(
                log_likelihood
                + np.log(_MATCH_RATE_GRID)
                + prior_non_matches * np.log1p(-_MATCH_RATE_GRID)
            )
        ]
        match_rate = when(
            col("resemblance") == similarity_type, float(fitted_rate)
        ).otherwise(match_rate)
    prior = match_rate * col("strength")
    return prior / (prior + (1 - prior) * exp(-col("evidence")))


def resolve_brands(
    directory: DataFrame, stop_words: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return each location with its brand's id (smallest location id), most frequent name and location count.

    ``match_probability`` is the probability that the location's sign matches the more frequent sign it was linked
    to, or null if there is no such link. A location without a usable name forms its own brand.
    """
    cuisine = nullif(upper(trim("cuisine_description")), lit(""))
    locations = materialize(
        with_clean_name(directory, stop_words).select(
            "camis",
            "dba",
            "clean_name",
            hash_if_long(
                concat("clean_name", lit(" /"), coalesce(cuisine, lit("")))
            ).alias("label"),
            cuisine.alias("cuisine"),
            phone_number(col("phone")).alias("phone"),
            address_key(col("building"), col("street"), col("zipcode")).alias(
                "address"
            ),
        )
    )
    name_stats = build_name_stats(locations)
    frequencies = _compute_value_frequencies(locations, name_stats)
    contacts = frequencies.where(col("is_shared") & col("field").isin(*CONTACT_FIELDS))
    pairs = generate_candidate_pairs(
        name_stats, contacts.select("sign", "field", "value")
    )
    candidates = materialize(_with_log_likelihood_ratio(pairs, frequencies))

    best_match = F.max(
        struct(
            _match_probability(candidates).alias("match_probability"),
            col("main").alias("b"),
        )
    )
    edges = (
        candidates.groupBy(col("variant").alias("a"))
        .agg(best_match.alias("link"))
        .select("a", "link.*")
    )
    edges = materialize(edges.where(col("match_probability") > min_probability))
    delete_materialized(frequencies, pairs, candidates)

    sign_components = with_component(name_stats.drop("words", "known"), "sign", edges)
    brands = sign_components.groupBy("component").agg(
        F.min("first_camis").alias("brand_id"),
        most_frequent("clean_name").alias("brand_name"),
        F.sum("location_count").alias("brand_locations"),
    )
    brand_lookup = join_on(sign_components, brands, ["component"]).join(
        edges, col("sign") == col("a"), "left"
    )
    return join_on(locations, brand_lookup, ["label"], "left").select(
        "camis",
        "dba",
        coalesce("brand_id", "camis").alias("brand_id"),
        "brand_name",
        coalesce("brand_locations", lit(1)).alias("brand_locations"),
        "match_probability",
    )
