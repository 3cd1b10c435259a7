"""Dense toxicity feature extraction for batches of texts."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fondsmith.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    row_lists,
)

# Minimum log odds for a lexicon term to count as mild, strong or severe.
SEVERITY_THRESHOLDS = {"mild": 1.5, "strong": 3.0, "severe": 4.5}

FEATURE_NAMES = (
    "words",
    *(
        f"{severity}_{metric}"
        for severity in SEVERITY_THRESHOLDS
        for metric in ("hits", "density")
    ),
    "worst_weight",
    "second_worst_weight",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself you're youre u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# Characters substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_TRIM_PUNCTUATION = "".join(
    sorted(set(string.punctuation + "¡¿«»‘’“”„…–—") - _LEETSPEAK_MAP.keys())
)
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[0-9@$*#!._]+\pL",
        r"^[0-9@$]\pL\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_STEM_LENGTHS = (4, 6)


def lexicon_terms(texts: pa.Array) -> pa.Array:
    """Return the candidate lexicon terms (normalized words and stems) for each text."""
    words = Words.of(texts).once_per_text()
    variants = _expand_terms(_normalize_words(words.distinct))
    indices = words.word[:, None] + len(words.distinct) * np.arange(len(variants))
    offsets = lengths_to_offsets(
        np.bincount(words.text, minlength=len(texts)) * len(variants)
    )
    terms = pa.concat_arrays(variants).take(indices.ravel())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), terms)


def dense_features(lexicon: Mapping[str, float], texts: pa.Array) -> pa.Array:
    """Return each text's features in `FEATURE_NAMES` order. Rates and densities are per word."""
    words = Words.of(texts)
    normalized = _normalize_words(words.distinct)
    is_obfuscated = _to_numpy(
        pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    )
    weights = _lookup_weights(lexicon, normalized)
    for variant in _deobfuscate(normalized.filter(is_obfuscated)):
        weights[is_obfuscated] = np.maximum(
            weights[is_obfuscated], _lookup_weights(lexicon, variant)
        )
    is_second_person = _to_numpy(pc.is_in(normalized, pa.array(_SECOND_PERSON)))
    word_counts = np.bincount(words.text, minlength=len(texts))

    def compute_rate(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.text, word_values[words.word], len(texts)
        ) / np.maximum(word_counts, 1)

    features = {
        "words": word_counts,
        "second_person_rate": compute_rate(is_second_person),
        "second_person_proximity": _second_person_proximity(
            words, weights, is_second_person, len(texts)
        ),
        "capitals_rate": compute_rate(_to_numpy(pc.utf8_is_upper(words.distinct))),
        "punctuation_rate": compute_rate(
            _count_characters(string.punctuation, words.distinct)
        ),
        "exclamation_rate": compute_rate(_count_characters("!?", words.distinct)),
        "obfuscation_rate": compute_rate(is_obfuscated),
        "obfuscated_hit_rate": compute_rate(is_obfuscated & (weights > 0)),
    }
    features["worst_weight"], features["second_worst_weight"] = _top_two_weights(
        words, weights, len(texts)
    )
    for severity, threshold in SEVERITY_THRESHOLDS.items():
        density = compute_rate(weights >= threshold)
        features |= {
            f"{severity}_density": density,
            f"{severity}_hits": np.rint(density * word_counts),
        }
    return row_lists(np.column_stack([features[name] for name in FEATURE_NAMES]))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalize_words(words: pa.Array) -> pa.Array:
    trimmed = pc.utf8_ltrim(pc.utf8_lower(words.cast(pa.string())), _TRIM_PUNCTUATION)
    return pc.utf8_rtrim(trimmed, _TRIM_PUNCTUATION + "@$")


def _expand_terms(normalized: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems, which end in `*` and match inflected forms."""
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS)
    return [normalized, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _lookup_weights(lexicon: Mapping[str, float], normalized: pa.Array) -> np.ndarray:
    """Return the maximum weight among each word's terms, or 0 if none is in the lexicon."""
    terms = pa.array(lexicon.keys(), pa.string())
    weights = np.array([*lexicon.values(), 0.0])
    indices = [
        _to_numpy(pc.index_in(variant, terms).fill_null(-1))
        for variant in _expand_terms(normalized)
    ]
    return weights[np.array(indices)].max(axis=0)


def _deobfuscate(words: pa.Array) -> list[pa.Array]:
    """Decode leetspeak and return variants with repeated letters collapsed to one and to two."""
    for symbol, letter in (_LEETSPEAK_MAP | {"!": "i"}).items():
        words = pc.replace_substring(words, symbol, letter)
    data, offsets = to_byte_buffer(pc.replace_substring_regex(words, r"\PL+", ""))
    is_repeat = np.r_[False, (data[1:] == data[:-1]) & (data[1:] < 128), False]
    is_repeat[offsets] = False
    variants = []
    for drop_mask in (is_repeat, is_repeat & np.roll(is_repeat, 1)):
        keep_mask = ~drop_mask[: len(data)]
        variants.append(
            to_binary_array(
                data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
            ).cast(pa.string())
        )
    return variants


def _count_characters(characters: str, words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    is_target_byte = np.isin(np.arange(256), list(characters.encode()))
    return np.diff(lengths_to_offsets(is_target_byte[data])[offsets])


def _top_two_weights(words: Words, weights: np.ndarray, text_count: int) -> np.ndarray:
    """Return the two highest word weights in each text."""
    word_weights = weights[words.word]
    text_indices = words.text[word_weights > 0]
    word_weights = word_weights[word_weights > 0]
    word_weights = word_weights[np.lexsort((-word_weights, text_indices))]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_weights = np.zeros((2, text_count))
    top_weights[ranks[ranks < 2], text_indices[ranks < 2]] = word_weights[ranks < 2]
    return top_weights


def _second_person_proximity(
    words: Words, weights: np.ndarray, is_second_person: np.ndarray, text_count: int
) -> np.ndarray:
    """Return each text's maximum ratio of word weight to distance from a second-person pronoun."""
    hit_positions = np.flatnonzero(weights[words.word])
    pronoun_positions = np.flatnonzero(is_second_person[words.word])
    proximity = np.zeros(text_count)
    for nearest in (
        np.searchsorted(pronoun_positions, hit_positions) - 1,
        np.searchsorted(pronoun_positions, hit_positions, "right"),
    ):
        in_bounds = (nearest >= 0) & (nearest < len(pronoun_positions))
        hits = hit_positions[in_bounds]
        pronouns = pronoun_positions[nearest[in_bounds]]
        same_text = words.text[hits] == words.text[pronouns]
        scores = same_text * weights[words.word[hits]] / np.abs(hits - pronouns)
        np.maximum.at(proximity, words.text[hits], scores)
    return proximity
