"""Lexicon and regex labelling functions (voters) for toxicity. Individual voters may be noisy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reachbook.llm.stems import (
    StemCounts,
    StemMatrix,
    normalize_texts,
    iter_text_blocks,
)

# A text's votes are packed into a bitmask, and the label model processes each distinct mask once.
MAX_VOTERS = 20

_MINED_TIMES = (1, 2, 3)


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires when a text has at least ``times`` RE2 ``pattern`` matches.

    Attributes:
        hunch: prior probability that a matching text is toxic, refined during fitting.
        raw: whether to match against the raw text. Otherwise the text is lowercased and each
            word is padded with its own leading and trailing space.
    """

    name: str
    pattern: str
    hunch: float = 0.9
    times: int = 1
    raw: bool = False


def make_lexicon_voter(
    name: str, entries: Iterable[str], hunch: float = 0.9, times: int = 1
) -> Voter:
    """Build a voter that requires at least ``times`` total matches of lowercase words or phrases.

    A trailing ``*`` in an entry matches any word suffix, and a trailing ``+`` a non-empty one.
    """
    wildcards = {"*": "", "+": "[^ ]"}
    terms = [entry.replace(" ", "  ") for entry in entries]
    alternation = "|".join(
        rf"\Q{term.rstrip('*+')}\E{wildcards.get(term[-1], ' ')}" for term in terms
    )
    return Voter(name, f" (?:{alternation})", hunch, times)


# Common abuse in English, German, French and Spanish, followed by signals of angry or polite tone.
DEFAULT_VOTERS = (
    make_lexicon_voter(
        "stupidity", ["idiot*", "moron*", "stupid*", "dumb", "imbecile*", "cretin*"]
    ),
    make_lexicon_voter(
        "mockery",
        ["loser", "losers", "clown", "clowns", "fool", "fools", "jerk", "freak"],
    ),
    make_lexicon_voter(
        "contempt", ["pathetic", "worthless", "useless", "despicable", "disgrace"]
    ),
    make_lexicon_voter(
        "disgust",
        ["disgusting", "scum*", "trash", "filth*", "vermin", "vile", "repulsive"],
    ),
    make_lexicon_voter(
        "profanity",
        ["fuck*", "shit", "shitty", "bullshit", "asshole*", "bitch*", "bastard*"],
    ),
    make_lexicon_voter(
        "hostility", ["shut up", "go to hell", "drop dead", "hate you", "kill you*"]
    ),
    make_lexicon_voter(
        "foreign_abuse",
        [
            *("arschloch", "dummkopf", "abschaum", "trottel", "halt die fresse"),
            *("connard*", "salope*", "abruti*", "ordure", "ta gueule"),
            *("gilipollas", "estúpid*", "imbécil*", "cabrón", "escoria"),
        ],
    ),
    Voter(
        "name_calling", r" you +(?:are|re) +(?:such +an?|so|nothing +but) ", hunch=0.5
    ),
    Voter(
        "masked_word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
        raw=True,
    ),
    Voter("shouting", r"(?:[A-Z]{3,}[!,.]* +){4}", hunch=0.15, raw=True),
    Voter("exclaiming", r"[!?]{2}", hunch=0.15, raw=True),
    make_lexicon_voter(
        "courtesy",
        ["please", "thank*", "sorry", "danke", "merci", "gracias"],
        hunch=0.02,
    ),
)


def _pad_words(texts: pa.Array) -> pa.Array:
    double_spaced = pc.replace_substring(normalize_texts(texts), " ", "  ").cast(
        pa.string()
    )
    return pc.binary_join_element_wise("", double_spaced, "", " ")


def vote_bitmask(text: Column | str, voters: Sequence[Voter]) -> Column:
    """Return a bitmask with bit n set if voter n fires. Null text is treated as empty."""
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"There must be 1 to {MAX_VOTERS} voters, not {len(voters)}")

    @arrow_udf("bigint")
    def vote(texts: pa.Array) -> pa.Array:
        votes = np.zeros(len(texts), np.int64)
        for start, raw in iter_text_blocks(texts.fill_null("")):
            padded = _pad_words(raw)
            for bit, voter in enumerate(voters):
                pattern = "(?s:.*)".join([f"(?:{voter.pattern})"] * voter.times)
                matches = pc.match_substring_regex(
                    raw if voter.raw else padded, pattern
                )
                votes[start + pc.indices_nonzero(matches).to_numpy()] |= 1 << bit
        return pa.array(votes)

    return vote(text)


def mine_lexicons(matrix: StemMatrix, min_gain: float = 9.0) -> list[Voter]:
    """Build voters from the stems that predict toxicity in the labelled examples.

    Each step greedily selects the stem and count threshold that best split the uncovered examples,
    requiring precision above 50% and a log-likelihood gain of at least ``min_gain``. Spuriously
    correlated words drop out once the truly predictive stem is selected. The search stops only
    when no stem in the matrix qualifies.
    """

    def log_likelihood(n_toxic: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        class_counts = np.maximum([n_toxic, n_texts - n_toxic], 1e-9)
        return (class_counts * np.log(class_counts / class_counts.sum(axis=0))).sum(
            axis=0
        )

    targets = matrix.targets
    uncovered = np.ones(len(matrix.targets))
    entries = {}

    def compute_gains(page: StemCounts) -> np.ndarray:
        """Return the gain per stem (rows) and count threshold (columns), or 0 if ineligible."""
        uncovered_targets = uncovered * targets
        n_texts, n_toxic = (
            np.column_stack(
                [
                    page.sums(weights[page.rows] * (page.counts >= n))
                    for n in _MINED_TIMES
                ]
            )
            for weights in (uncovered, uncovered_targets)
        )
        total_toxic = uncovered_targets.sum()
        total_texts = uncovered.sum()
        split_ll = log_likelihood(n_toxic, n_texts) + log_likelihood(
            total_toxic - n_toxic, total_texts - n_texts
        )
        gain = split_ll - log_likelihood(total_toxic, total_texts)
        return np.where((2 * n_toxic > n_texts) & (gain >= min_gain), gain, 0)

    while len(
        (page := matrix.gaining(lambda counts: compute_gains(counts).max(axis=1))).stems
    ):
        # Once gains fall below the page's initial minimum, a stem outside the page may be better.
        page_cutoff = compute_gains(page).max(axis=1).min()
        while (gain := compute_gains(page)).max() >= page_cutoff:
            stem_id, threshold_idx = np.unravel_index(gain.argmax(), gain.shape)
            times = entries[page.stems[stem_id].as_py()] = _MINED_TIMES[threshold_idx]
            uncovered[page.rows[(page.found == stem_id) & (page.counts >= times)]] = 0
    single_match_stems = [stem for stem, times in entries.items() if times == 1]
    voters = [
        make_lexicon_voter(f"mined_{times}", entries, 0.5, times)
        for times in _MINED_TIMES
        if entries
    ]
    return (
        voters + [make_lexicon_voter("mined_decisive", single_match_stems)]
        if single_match_stems
        else voters
    )
