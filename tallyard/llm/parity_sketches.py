"""Parity sketches of shingle sets, and what they prove about the sets' similarity.

Each shingle flips the one bit of a sketch that its hash names. Shared shingles flip the same bits,
so the Hamming distance of two sketches never exceeds the sets' symmetric difference. Sets of sizes
a and b with Jaccard similarity t differ in at most (a + b)(1 - t)/(1 + t) shingles, their slack.

For joining, a sketch has a bit for every 64-bit hash and is cut into blocks, each stored as the XOR
of the numbers of its set bits. Linked sets differ in no more blocks than their slack, so by the
pigeonhole principle they agree in one of any slack + 1. The number of blocks must suit the sets'
size, hence the bands. For comparing, a sketch is folded to a few bits per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.words import GOLDEN, Lists, offsets_of, split_words

# Band b holds the sets of up to BAND_TOPS[b] shingles. Its sketches have half as many blocks.
BAND_TOPS = 64 * 4 ** np.arange(14)
FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Placements:
    """Which set (`owners`) is sketched in which of the `bands`, and its `slack` towards any partner there."""

    owners: np.ndarray
    bands: np.ndarray
    slack: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """The hashes of each text's distinct runs of `width` words. A shorter text is one shingle, a wordless one none."""
    words = split_words(pc.ascii_lower(texts)).hashes()
    needed = np.repeat(np.minimum(words.sizes(), width), words.sizes())
    return words.windows(width).where(words.room() >= needed).distinct()


def slack(total_size: np.ndarray, percent: int) -> np.ndarray:
    """The largest symmetric difference at which two sets with so many shingles between them are linked."""
    return total_size * (100 - percent) // (100 + percent)


def place_in_bands(sizes: np.ndarray, percent: int) -> Placements:
    """A pair meets in the band of its larger set, so a set enters each band from its own to its largest partner's."""
    largest_partner = sizes * 100 // percent
    bottoms = np.concatenate([[0], BAND_TOPS[:-1]])
    owners, bands = np.nonzero(
        (sizes[:, None] <= BAND_TOPS) & (largest_partner[:, None] > bottoms)
    )
    partners = np.minimum(largest_partner[owners], BAND_TOPS[bands])
    return Placements(owners, bands, slack(sizes[owners] + partners, percent))


def sketch_blocks(sets: Lists, placed: Placements) -> Lists:
    """For each placement, the blocks of its sketch that are not blank, as join keys.

    Blank blocks would match half the corpus. They are not needed while a sketch has more other
    blocks than slack. The rare sketch that has not keeps one, on which all such sketches meet.
    """
    shingles = sets.take(placed.owners)
    widths = BAND_TOPS[placed.bands] // 2
    starts = offsets_of(widths)
    owners = shingles.owners()
    blocks = Lists(np.zeros(starts[-1], np.uint64), starts)
    places = starts[owners] + (shingles.values.view(np.int64) & (widths[owners] - 1))
    np.bitwise_xor.at(blocks.values, places, shingles.values)

    keep = blocks.values != 0
    for sparse in np.flatnonzero(blocks.holding(keep).sums() <= placed.slack):
        own = slice(starts[sparse], starts[sparse + 1])
        keep[starts[sparse] + np.argmin(keep[own])] = True
    keys = blocks.where(keep)
    return keys.holding(
        (keys.values + placed.bands.astype(np.uint64)[keys.owners()] * GOLDEN).view(
            np.int64
        )
    )


def verified_links(
    sets: Lists, percent: int, sides: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set that has some, the later sets that it links with, and their exact similarities.

    With `sides`, only links between sets of different sides are sought. Sizes and the Hamming
    distance of folded sketches rule out most pairs before their shingles are compared.
    """
    sizes, sketches = sets.sizes(), _folded(sets)
    distinct, codes = np.unique(sets.values, return_inverse=True)
    coded = sets.holding(codes.astype(np.int32))
    held = np.zeros(len(distinct), bool)
    sides = np.arange(len(sizes)) if sides is None else sides
    for one in range(len(sizes) - 1):
        others = one + 1 + np.flatnonzero(sides[one + 1 :] != sides[one])
        distances = np.bitwise_count(sketches[others] ^ sketches[one]).sum(
            axis=1, dtype=np.int64
        )
        at_least = np.maximum(distances, np.abs(sizes[others] - sizes[one]))
        others = others[at_least <= slack(sizes[others] + sizes[one], percent)]
        if not len(others):
            continue
        own = codes[sets.offsets[one] : sets.offsets[one + 1]]
        held[own] = True
        theirs = coded.take(others)
        shared = theirs.holding(held[theirs.values]).sums()
        held[own] = False
        united = sizes[others] + sizes[one] - shared
        linked = 100 * shared >= percent * united
        if linked.any():
            yield one, others[linked], shared[linked] / united[linked]


def _folded(sets: Lists) -> np.ndarray:
    """One row of 64-bit words per set, all of the width that suits their mean size."""
    width = int(sets.sizes().mean()) * FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets.sizes()) * width, np.uint64)
    words = sets.owners() * width + ((sets.values >> 6) % width).astype(np.int64)
    np.bitwise_xor.at(sketches, words, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, width)
