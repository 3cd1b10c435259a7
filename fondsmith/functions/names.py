"""Expressions for the agents (people, organizations and families) mentioned in records."""

from fondsmith.functions.values import (
    array_expr,
    is_in,
    array_or_empty,
    quoted,
    struct_expr,
)

# Maps each creator type to its catalogue record type.
AGENT_MODELS = {
    "person": "agent_person",
    "organization": "agent_corporate_entity",
    "family": "agent_family",
}


def is_valid_creator(agent_type: str, name: str) -> str:
    return f"({name} IS NOT NULL AND {is_in(agent_type, AGENT_MODELS)})"


def agent_mentions(creators: str, organization: str) -> str:
    """Return an array of a record's creators in order, followed by its organization."""
    donor = struct_expr(name=organization, type="'organization'")
    return f"concat({array_or_empty(creators)}, {array_expr(donor)})"


ACCESSION_MENTIONS = agent_mentions("creators", "organization")
TRANSFER_MENTIONS = agent_mentions(
    "metadata.record_creators", "metadata.source_organization"
)


def name_struct(agent_type: str, name: str) -> str:
    """Build the catalogue name struct, with nulls for fields that do not apply to the agent type.

    A person's name is split at the last comma and space (`Surname, Given`), falling back to
    the last space (`Given Surname`).
    """
    is_inverted = f"contains({name}, ', ')"
    surname = f"if({is_inverted}, {_substring_before_last(name, ', ')}, {_substring_after_last(name, ' ')})"
    given_name = f"if({is_inverted}, {_substring_after_last(name, ', ')}, {_substring_before_last(name, ' ')})"
    return struct_expr(
        primary_name=f"CASE {agent_type} WHEN 'person' THEN {surname} "
        f"WHEN 'organization' THEN {name} END",
        rest_of_name=f"if({agent_type} = 'person', {given_name}, NULL)",
        family_name=f"if({agent_type} = 'family', {name}, NULL)",
        name_order=f"if({agent_type} = 'person', 'inverted', NULL)",
        rules="'dacs'",
        source="'local'",
        sort_name_auto_generate="true",
    )


def name_match_key(title: str) -> str:
    """Build a key for matching name variants from a title's sorted, lowercased words.

    The title is first NFC-normalized using the ICU library bundled with Spark. That call is
    slow, so it is skipped for ASCII titles.
    """
    nfc_expr = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {title}, false)"
    normalized = f"if(octet_length({title}) = length({title}), {title}, {nfc_expr})"
    word_pattern = quoted(r"[\p{L}\p{N}]+")
    return f"array_join(sort_array(regexp_extract_all(lower({normalized}), {word_pattern}, 0)), ' ')"


def _substring_after_last(text: str, separator: str) -> str:
    return f"substring_index({text}, '{separator}', -1)"


def _substring_before_last(text: str, separator: str) -> str:
    """Return the text before the last separator, or an empty string if there is no separator."""
    suffix_length = (
        f"length({_substring_after_last(text, separator)}) + {len(separator)}"
    )
    return f"left({text}, length({text}) - ({suffix_length}))"
