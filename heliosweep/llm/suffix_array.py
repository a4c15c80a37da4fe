"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003), for one shard of a corpus."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    alphabet_size = int(padded.max()) + 1
    radix = max(alphabet_size, size + 2)
    pairs = padded[:-1] * alphabet_size + padded[1:]
    if alphabet_size**2 * radix >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sampled positions. If there are ties, recurse on the string of their ranks. An empty
    # suffix acts as the sentinel for the first half of that string when it does not end in a padded triple.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * radix + padded[sample + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(
        np.diff(triples[order], prepend=triples[order[0]]) > 0
    )
    if triple_ranks[order[-1]] + 1 < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < size]

    # Shifting any two suffixes by at most two symbols puts both at sampled positions, whose ranks break the tie.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * radix + ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * radix + ranks[starts + 2]

    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    insert_positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    return np.insert(sample, insert_positions, non_sample)


def find_repeated_windows(
    data: bytes, is_valid_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the valid start positions whose ``window`` bytes also occur at another valid start position.

    Equal windows are adjacent in suffix order, so only adjacent prefixes are compared, one machine word at a time.
    """
    order = build_suffix_array(np.frombuffer(data, np.uint8))
    order = order[is_valid_start[order]]
    word_size = 8 if window >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"u{word_size}", data, strides=1)
    left, right = order[:-1], order[1:]
    for offset in [window - word_size, *range(0, window - word_size, word_size)]:
        is_equal = words[left + offset] == words[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated
