"""Address imputation and fuzzy deduplication of locations."""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.text import normalize_address_words, strip_zip_extension
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_join, match
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.star import with_keys
from tillhouse.schema import ADDRESS
from tillhouse.session import materialize

# Words where a one-character edit means a different location: numbers, single letters and directions.
_DISTINGUISHING_WORD_PATTERN = r"'\\p{N}|^.$|^(north|south|east|west|[ns][ew])$'"


def impute_address_fields(silver: DataFrame) -> DataFrame:
    """Use the complete addresses to impute a value for each address with exactly one null field.

    A value is imputed only if exactly one complete address matches on the other three fields.
    """
    addresses = silver.select(*ADDRESS).distinct()
    masked_structs = ", ".join(
        "struct("
        + ", ".join(
            f"{'string(NULL)' if name == masked_col else name} AS {name}"
            for name in ADDRESS
        )
        + f", {masked_col} AS suggestion)"
        for masked_col in ADDRESS
    )
    candidates = (
        addresses.dropna()
        .selectExpr(f"inline(array({masked_structs}))")
        .groupBy(*ADDRESS)
        .agg(*named_exprs(found="count(*)", suggestion="min(suggestion)"))
    )
    null_count = " + ".join(f"int({name} IS NULL)" for name in ADDRESS)
    when_clauses = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in ADDRESS)
    return match(
        addresses.filter(f"{null_count} = 1"), candidates, ADDRESS, "left"
    ).select(
        *ADDRESS,
        *named_exprs(
            missing_column=f"CASE {when_clauses} END",
            candidates="coalesce(found, 0)",
            filled_value="if(found = 1, suggestion, NULL)",
        ),
    )


def canonicalize_locations(silver: DataFrame) -> DataFrame:
    """Map each location to the most frequent variant of the same address.

    Matching ignores case, accents, punctuation, abbreviations, bracketed notes and zip extensions.
    It also allows one typo or transposition if the zip code, numbers and directions match.
    Addresses without a street do not identify a location and are never merged.
    """
    match_key = "concat_ws('|', {}, coalesce(zip, ''))".format(
        ", ".join(f"concat_ws(' ', {name})" for name in ("street", "town", "region"))
    )
    distinguishing_words = f"concat_ws(' ', filter(street, word -> word RLIKE {_DISTINGUISHING_WORD_PATTERN}))"
    variants = materialize(
        silver.groupBy(*ADDRESS)
        .agg(*named_exprs(row_count="count(*)"))
        .transform(with_keys, "location_key")
        .select(
            "*",
            *named_exprs(
                street=normalize_address_words("delivery_address"),
                town=normalize_address_words("city"),
                region=normalize_address_words("state"),
                zip=f"nullif({strip_zip_extension('zip_code')}, '')",
            ),
        )
        .select(
            "location_key",
            *ADDRESS,
            "row_count",
            *named_exprs(
                place=f"if(array_size(street) > 0, {match_key}, location_key)",
                vicinity=f"if(array_size(street) > 0, concat(zip, '|', {distinguishing_words}), NULL)",
            ),
        ),
        "spellings",
    )
    typo_pairs = find_similar_pairs(variants, ["vicinity"], "place").filter(
        "distance = 1 OR sort_array(split(a, '')) = sort_array(split(b, ''))"
    )
    components = connected_components(typo_pairs).withColumnRenamed("node", "place")
    clustered_variants = variants.join(components, "place", "left").select(
        "location_key",
        *ADDRESS,
        "row_count",
        *named_exprs(place="coalesce(component, place)"),
    )
    location_cols = ("location_key", *ADDRESS)
    survivor_order = f"-row_count, length(concat_ws('', {', '.join(ADDRESS)})), {', '.join(location_cols)}"
    survivors = clustered_variants.groupBy("place").agg(
        *named_exprs(survivor=f"min(struct({survivor_order}))", spellings="count(*)")
    )
    return match(clustered_variants, survivors, ["place"]).selectExpr(
        *location_cols,
        *(f"survivor.{name} AS merged_{name}" for name in location_cols),
        "spellings",
        "row_count",
    )


def resolve_address_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate address entries and add the key and address of each one's canonical location."""
    entries = entries.select("entry_id", *ADDRESS).distinct()
    location_lookup = canonicalize_locations(entries).drop(
        "location_key", "spellings", "row_count"
    )
    return salted_join(entries, {ADDRESS: materialize(location_lookup, "places")})
