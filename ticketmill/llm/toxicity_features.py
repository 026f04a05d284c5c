"""Dense features for toxicity classification, computed from the text alone."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm.ragged import row_indices
from ticketmill.llm.words import split_words

# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur du dich dir dein deine euch
    tu toi ton vous votre tú usted ustedes vosotros você vocês
""".split()

# Characters used to evade filters, mapped to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Words are looked up in full and by prefixes of these lengths, to match inflected forms.
STEM_LENGTHS = (4, 5, 7)
# The minimum evidence, in nats, for a lexicon term to reach each tier.
EVIDENCE_TIERS = {"weak": 4.0, "likely": 8.0, "sure": 16.0}

FEATURES = (
    *(
        f"{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in (*(f"{tier}_density" for tier in EVIDENCE_TIERS), "strongest")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”‘’¿¡…"


@dataclass(frozen=True)
class Lexicon:
    """Terms and their toxicity evidence scores. Stems are marked by a trailing space.

    ``evidence`` has one row per term and one column per lexicon variant. Training uses out-of-fold
    variants to prevent a document's own label from leaking into its features.
    """

    terms: pa.Array
    evidence: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return the evidence row for each term, or zeros for an unknown term."""
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.pad(self.evidence, ((0, 1), (0, 0)))[indices]


class Vocabulary:
    """The dictionary-encoded words of a batch of texts, with each spelling's normalized form."""

    def __init__(self, texts: pa.Array):
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        self.n_words = np.diff(offsets)
        self.text_of_word = row_indices(self.n_words)
        self.spelling_of_word = words.indices.to_numpy().astype(np.intp)
        self.spellings = words.dictionary
        self.trimmed = pc.utf8_trim(self.spellings, _EDGE_PUNCTUATION)
        lowercased = pc.utf8_lower(self.trimmed)
        self.disguised = _is_obfuscated(lowercased)
        self.forms = pc.replace_with_mask(
            lowercased, self.disguised, _deobfuscate(lowercased.filter(self.disguised))
        )

    def terms(self) -> list[pa.Array]:
        """Return the normalized forms, followed by one array of stems per stem length."""
        stems = (
            pc.utf8_slice_codeunits(self.forms, 0, length) for length in STEM_LENGTHS
        )
        return [
            self.forms,
            *(pc.binary_join_element_wise(stem, " ", "") for stem in stems),
        ]

    def positions(self, spelling_mask) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by the mask."""
        return np.flatnonzero(np.asarray(spelling_mask)[self.spelling_of_word])

    def rate(self, positions: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words that are at the given positions."""
        counts = np.bincount(self.text_of_word[positions], minlength=len(self.n_words))
        return counts / self.n_words.clip(1)

    def greatest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum value over the given positions, defaulting to 0."""
        result = np.zeros(len(self.n_words))
        np.maximum.at(result, self.text_of_word[positions], values)
        return result


def extract_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each text using its lexicon variant; all 0 if it has no words."""
    vocab = Vocabulary(texts)
    word_evidence, *stem_evidence = map(lexicon.look_up, vocab.terms())
    features, offensive_positions = {}, []
    for kind, table in (
        ("word", word_evidence),
        ("stem", np.maximum.reduce(stem_evidence)),
    ):
        match_positions = vocab.positions(table.any(axis=1))
        evidence = table[
            vocab.spelling_of_word[match_positions],
            variants[vocab.text_of_word[match_positions]],
        ]
        for tier, threshold in EVIDENCE_TIERS.items():
            features[f"{kind}_{tier}_density"] = vocab.rate(
                match_positions[evidence >= threshold]
            )
        features[f"{kind}_strongest"] = vocab.greatest(match_positions, evidence)
        offensive_positions.append(
            match_positions[evidence >= EVIDENCE_TIERS["likely"]]
        )

    pronoun_positions = vocab.positions(
        pc.is_in(vocab.forms, pa.array(SECOND_PERSON_PRONOUNS))
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocab.trimmed), pc.greater(pc.utf8_length(vocab.trimmed), 1)
    )
    has_punctuation = pc.not_equal(vocab.trimmed, vocab.spellings)
    return features | {
        "second_person_rate": vocab.rate(pronoun_positions),
        "second_person_proximity": _proximity(
            vocab, np.concatenate(offensive_positions), pronoun_positions
        ),
        "capitals_rate": vocab.rate(vocab.positions(is_all_caps)),
        "punctuation_rate": vocab.rate(vocab.positions(has_punctuation)),
        "exclamation_rate": vocab.rate(
            vocab.positions(pc.match_substring(vocab.spellings, "!"))
        ),
        "obfuscation_rate": vocab.rate(vocab.positions(vocab.disguised)),
        "log_words": np.log1p(vocab.n_words),
    }


def _is_obfuscated(words: pa.Array) -> pa.Array:
    """Flag words that mix letters with leetspeak, or have ``*``, ``.`` or ``_`` between letters."""
    leet_chars = "".join(LEETSPEAK_MAP)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    pattern = rf"\pL[{leet_chars}]|[{leet_chars}]\pL|\pL[*._]+\pL"
    matches = pc.match_substring_regex(words.filter(is_non_alpha), pattern)
    return pc.replace_with_mask(is_non_alpha, is_non_alpha, matches)


def _deobfuscate(words: pa.Array) -> pa.Array:
    for char, replacement in (*LEETSPEAK_MAP.items(), (".", ""), ("_", "")):
        words = pc.replace_substring(words, char, replacement)
    return words


def _proximity(
    vocab: Vocabulary, offensive_positions: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return the inverse minimum word distance from an offensive word to a second-person pronoun."""
    if not len(pronoun_positions):
        return np.zeros(len(vocab.n_words))
    next_indices = np.searchsorted(pronoun_positions, offensive_positions)
    neighbours = pronoun_positions[
        np.stack([next_indices - 1, next_indices]).clip(0, len(pronoun_positions) - 1)
    ]
    same_text = (
        vocab.text_of_word[neighbours] == vocab.text_of_word[offensive_positions]
    )
    return vocab.greatest(
        offensive_positions,
        (same_text / abs(neighbours - offensive_positions).clip(1)).max(axis=0),
    )
