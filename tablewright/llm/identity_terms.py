"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same group can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "heterosexuals"),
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
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    ("asians", "africans", "europeans", "hispanics", "latinos", "arabs"),
    ("american", "mexican", "chinese", "indian", "nigerian", "russian", "german"),
    ("americans", "mexicans", "indians", "nigerians", "russians", "germans"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("disabled", "deaf", "blind", "autistic"),
    ("elderly", "young", "teenage"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) pairs for each sentence that contains identity terms.

    ``text`` must be lowercase. The n-th counterfactual rotates every term n positions within its
    group, so each term is replaced by all of its alternatives.
    """
    term_lookup = {
        term: (group, pos) for group in groups for pos, term in enumerate(group)
    }
    for sentence in _SENTENCE.findall(text):
        words = _WORD.findall(sentence)
        matches = {
            i: term_lookup[word] for i, word in enumerate(words) if word in term_lookup
        }
        for shift in range(
            1, max((len(group) for group, _ in matches.values()), default=0)
        ):
            swapped = list(words)
            for i, (group, pos) in matches.items():
                swapped[i] = group[(pos + shift) % len(group)]
            yield " ".join(words), " ".join(swapped)
