"""Porter (1980) suffix-stripping stemmer for English terms.

Implements the five steps of M. F. Porter, "An algorithm for suffix
stripping", Program 14(3), 1980, as published in the paper.  Words of one
or two characters are returned unchanged.  The function is pure Python and
is only ever called on distinct terms (see ``functions.analysis``), so its
cost grows with the vocabulary, not with the text volume.
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    return ch != "y" or _consonants(word)[i]


@lru_cache(maxsize=64)
def _consonants(word: str) -> list[bool]:
    """For every letter whether it is a consonant; a y is one unless it follows one."""
    found: list[bool] = []
    for ch in word:
        found.append(ch not in _VOWELS and (ch != "y" or not found or not found[-1]))
    return found


def _measure(stem: str) -> int:
    """Number of vowel-consonant sequences in ``[C](VC)^m[V]``."""
    m = 0
    i = 0
    n = len(stem)
    while i < n and _is_consonant(stem, i):
        i += 1
    while i < n:
        while i < n and not _is_consonant(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _is_consonant(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _ends_double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _ends_cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    n = len(word)
    return (
        _is_consonant(word, n - 3)
        and not _is_consonant(word, n - 2)
        and _is_consonant(word, n - 1)
        and word[-1] not in "wxy"
    )


# Suffix rules of steps 2, 3 and 4 of the paper, in the paper's order.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest(word: str, suffixes, key=lambda entry: entry):
    """Rule whose suffix is the longest one ending ``word``, or None."""
    matches = [entry for entry in suffixes if word.endswith(key(entry))]
    return max(matches, key=lambda entry: len(key(entry))) if matches else None


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_rule(w: str, rules, min_measure: int) -> str:
    rule = _longest(w, rules, key=lambda entry: entry[0])
    if rule is None:
        return w
    suffix, replacement = rule
    stem = w[: -len(suffix)]
    if _measure(stem) > min_measure:
        return stem + replacement
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, _STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


# Stems remembered per Python worker; workers are reused across tasks, so a
# word is stemmed about once per worker, not once per batch.
STEM_CACHE_SIZE = 1 << 20


@lru_cache(maxsize=STEM_CACHE_SIZE)
def stem(word: str) -> str:
    """Stem one lower-case word."""
    if word is None or len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rule(w, _STEP2, 0)
    w = _replace_rule(w, _STEP3, 0)
    w = _step4(w)
    w = _step5(w)
    return w
