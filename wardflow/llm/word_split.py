"""Vectorised pre-tokenization for byte-pair encoding: splits a batch of texts into ``SPLIT_PATTERN`` matches."""

import numpy as np
import pyarrow as pa
import regex

from wardflow.llm.batches import to_binary_array, get_bytes_and_offsets, numbered

# Matches contractions, whitespace, and runs of letters, numbers or punctuation with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Character classes: 1 = whitespace, 2 = letter, 3 = number, 0 = other.
_KINDS, _WHITE_SPACE = r"(\s)|(\p{L})|(\p{N})", 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it. Every byte belongs to exactly one word."""
    data, offsets = get_bytes_and_offsets(texts)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_char_start[offsets] = True
    char_offsets = np.flatnonzero(is_char_start)
    text_bounds = np.searchsorted(char_offsets, offsets)
    first_bytes = data[char_offsets[:-1]]
    char_classes = _classify_characters(
        to_binary_array(data, np.diff(char_offsets)), first_bytes
    )
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[text_bounds] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_whitespace = char_classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (first_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((first_bytes == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for step in range(1, len(contraction)):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[first_bytes[matches + step] == contraction[step]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    word_starts = char_offsets[is_word_start]
    return to_binary_array(data, np.diff(word_starts)).cast(
        pa.binary()
    ), np.searchsorted(word_starts, offsets)


def _classify_characters(characters: pa.Array, first_bytes: np.ndarray) -> np.ndarray:
    """Return the class of each character, running the regex once per distinct character."""
    match_class = regex.compile(_KINDS).match

    def classify(distinct_chars: list[bytes]) -> np.ndarray:
        matches = (
            match_class(character.decode(errors="replace"))
            for character in distinct_chars
        )
        return np.array(
            [match.lastindex if match else 0 for match in matches], np.uint8
        )

    char_classes = classify([bytes([byte]) for byte in range(256)]).take(first_bytes)
    non_ascii_indices = np.flatnonzero(first_bytes >= 0x80)
    char_ids, distinct_chars = numbered(characters.take(non_ascii_indices))
    char_classes[non_ascii_indices] = classify(distinct_chars.to_pylist())[char_ids]
    return char_classes
