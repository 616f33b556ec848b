"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms within the same tuple are interchangeable.
IDENTITY_GROUPS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "european",
        "mexican",
        "chinese",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
    ("christen", "muslime", "juden", "frauen", "männer", "ausländer"),
    ("chrétiens", "musulmans", "juifs", "femmes", "hommes", "étrangers"),
    ("cristianos", "musulmanes", "judíos", "mujeres", "hombres", "extranjeros"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Rewrites sentences by replacing identity terms with their alternatives."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS) -> None:
        self._others = {
            term: [*group[index + 1 :], *group[:index]]
            for group in groups
            for index, term in enumerate(group)
            if len(group) > 1
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield normalized (original, counterfactual) pairs for sentences with identity terms."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = _WORD_PATTERN.findall(sentence)
            alternatives = {
                word: self._others[word] for word in self._others.keys() & words
            }
            for i in range(max(map(len, alternatives.values()), default=0)):
                swaps = {
                    term: options[i % len(options)]
                    for term, options in alternatives.items()
                }
                yield " ".join(words), " ".join(swaps.get(word, word) for word in words)
