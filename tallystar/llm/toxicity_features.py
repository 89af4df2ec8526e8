"""Dense text features for toxicity scoring, computed over Arrow batches."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    parent_indices,
    word_spans,
)

# Common insults in English, German, French and Spanish, a baseline for terms learned from labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    moron pathetic scum shit stupid worthless
    arschloch depp dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
""".split()

# Second-person words in the same languages.
SECOND_PERSON = """
    you your yours youre yourself yourselves u ur
    du dich dir dein deine euch
    tu toi te vous votre
    tú ti tus usted ustedes eres
""".split()

FEATURES = (
    *(f"{lexicon}_top" for lexicon in ("listed", "word", "stem", "abuse")),
    *(f"{lexicon}_density" for lexicon in ("listed", "word", "stem", "abuse")),
    "abuse_mass",
    "second_person_rate",
    "second_person_proximity",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "log_words",
)

# A term is either a whole word (width 0) or a word prefix of the given width.
WHOLE_WORD = 0
TERM_WIDTHS = (WHOLE_WORD, 3, 4, 5, 6, 7, 8)

_SEPARATORS = string.whitespace + ',;:/()[]"?'
_ENCLOSING_PUNCTUATION = string.punctuation + "“”„‘’«»¡¿…"
_LOOKALIKES = dict(zip("013457@$!", "oieastasi"))
# Exponent on term strengths, so many weak terms in a long text do not outweigh one strong term.
_SHARPNESS = 4


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_WORD_BYTE = ~_byte_mask(_SEPARATORS)
_PUNCTUATION = _byte_mask(string.punctuation)
_EXCLAMATION = _byte_mask("!?")
_CAPITAL = _byte_mask(string.ascii_uppercase)
_LETTER = _byte_mask(string.ascii_letters)
_IS_OBFUSCATION_BYTE = _byte_mask("".join(_LOOKALIKES) + "*#._")
_DEOBFUSCATION_TABLE = np.array(
    [ord(_LOOKALIKES.get(chr(byte), chr(byte))) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their toxicity strengths (0 to 1), keyed by term width."""

    terms: dict[int, tuple[pa.Array, np.ndarray]]

    def strengths(self, words: "Words", width: int) -> np.ndarray:
        terms, strengths = self.terms[width]
        term_indices = pc.index_in(words.terms(width), terms).fill_null(-1).to_numpy()
        return np.append(strengths, 0)[term_indices]


class Words:
    """Dictionary-encoded tokens: token i is `spellings[numbers[i]]` and occurs in text `rows[i]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)
        word_mask = _IS_WORD_BYTE[self.data]
        starts, ends = word_spans(word_mask, self.bounds)
        raw_tokens = binary_array(
            self.data[word_mask], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        token_bounds = np.searchsorted(starts, self.bounds)
        self.counts = np.diff(token_bounds)
        self.rows = parent_indices(token_bounds)
        self.numbers = raw_tokens.indices.to_numpy()
        self.spellings, self.obfuscated = _normalize_spellings(
            raw_tokens.dictionary.cast(pa.string())
        )

    def terms(self, width: int) -> pa.Array:
        if width == WHOLE_WORD:
            return self.spellings
        return pc.utf8_slice_codeunits(self.spellings, 0, width)

    def among(self, word_list: list[str]) -> np.ndarray:
        return pc.is_in(self.spellings, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of FEATURES per text. Null or empty texts produce all zeros."""
    words = Words(texts)
    word_counts = np.maximum(words.counts, 1)
    insult_strengths = words.among(INSULTS).astype(float)
    word_strengths, *stem_strengths = (
        lexicon.strengths(words, width) for width in TERM_WIDTHS
    )
    strengths_by_lexicon = {
        "listed": insult_strengths,
        "word": word_strengths,
        "stem": np.max(stem_strengths, axis=0),
    }
    abuse_strengths = np.max(list(strengths_by_lexicon.values()), axis=0)
    match_positions = np.flatnonzero((abuse_strengths > 0)[words.numbers])
    match_word_ids = words.numbers[match_positions]

    def sum_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.rows[positions], values, len(texts))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.rows[match_positions], values)
        return maxima

    features = {}
    for name, strengths in (strengths_by_lexicon | {"abuse": abuse_strengths}).items():
        features[f"{name}_top"] = max_per_text(strengths[match_word_ids])
        features[f"{name}_density"] = (
            sum_per_text(match_positions, strengths[match_word_ids] ** _SHARPNESS)
            / word_counts
        )
    weights = abuse_strengths[match_word_ids] ** _SHARPNESS
    second_person_positions = np.flatnonzero(words.among(SECOND_PERSON)[words.numbers])
    features |= {
        "abuse_mass": sum_per_text(match_positions, weights),
        "second_person_rate": sum_per_text(second_person_positions) / word_counts,
        "second_person_proximity": max_per_text(
            weights
            * _inverse_distance_to_nearest(
                match_positions, second_person_positions, words.rows
            )
        ),
        "obfuscation_rate": sum_per_text(
            np.flatnonzero(words.obfuscated[words.numbers])
        )
        / word_counts,
        "obfuscated_abuse_rate": sum_per_text(
            match_positions, weights * words.obfuscated[match_word_ids]
        )
        / word_counts,
        "log_words": np.log1p(words.counts),
        **_character_rates(words.data, words.bounds),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _normalize_spellings(raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, then undo and flag obfuscation such as "1d10t", "i.d.i.o.t" or "idiooot"."""
    lowercased = pc.utf8_rtrim(pc.utf8_lower(raw_words), _ENCLOSING_PUNCTUATION)
    data, bounds = flatten_bytes(
        pc.utf8_ltrim(
            lowercased, _ENCLOSING_PUNCTUATION.replace("$", "").replace("@", "")
        )
    )
    deobfuscated = _DEOBFUSCATION_TABLE[data]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (deobfuscated[1:] == deobfuscated[:-1]) & (
        deobfuscated[1:] < 0x80
    )
    is_repeat[bounds] = False
    is_elongation = (is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[:-1]
    keep_mask = ~(is_elongation | _PUNCTUATION[deobfuscated])
    spellings = binary_array(
        deobfuscated[keep_mask], bounds - _count_before(~keep_mask, bounds)
    )
    is_obfuscated = (
        np.diff(_count_before(is_elongation | _IS_OBFUSCATION_BYTE[data], bounds)) > 0
    )
    has_letters = np.diff(bounds) > np.diff(_count_before(~_LETTER[data], bounds))
    return spellings.view(pa.string()), is_obfuscated & has_letters


def _count_before(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.flatnonzero(mask), bounds)


def _inverse_distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return 1 / the distance in words to the nearest target in the same text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return (
        (row_ids[neighbours] == row_ids[positions])
        / np.maximum(np.abs(neighbours - positions), 1)
    ).max(axis=0)


def _character_rates(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    positions = np.flatnonzero((_CAPITAL | _PUNCTUATION)[data])
    matched_bytes = data[positions]
    matched_bounds = np.searchsorted(positions, bounds)
    class_masks = {
        "capital": _CAPITAL,
        "exclamation": _EXCLAMATION,
        "punctuation": _PUNCTUATION,
    }
    text_lengths = np.maximum(np.diff(bounds), 1)
    return {
        f"{name}_rate": np.diff(_count_before(mask[matched_bytes], matched_bounds))
        / text_lengths
        for name, mask in class_masks.items()
    }
