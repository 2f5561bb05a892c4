"""Per-token stemmers for the English-Russian analysis chain.

These are small pure functions over one lower-cased token. Jobs never call them per row:
they stem each distinct token once inside an Arrow-batched pandas UDF (see ``text``).

* ``porter_stem`` follows M. F. Porter, "An algorithm for suffix stripping" (1980).
* ``russian_stem`` follows the Snowball Russian stemming algorithm.
"""

from __future__ import annotations

# ---------------------------------------------------------------- English (Porter, 1980)


def _consonants(word: str) -> list[bool]:
    """Per letter: is it a consonant? A 'y' is one at the start or after a vowel."""
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in "aeiou":
            flags.append(False)
        elif ch == "y":
            flags.append(i == 0 or not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences of ``stem``."""
    m, seen_vowel = 0, False
    for consonant in _consonants(stem):
        if not consonant:
            seen_vowel = True
        elif seen_vowel:
            m, seen_vowel = m + 1, False
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _consonants(stem)[-1]


def _cvc(stem: str) -> bool:
    """Ends consonant-vowel-consonant, the last consonant not w, x or y."""
    if len(stem) < 3:
        return False
    flags = _consonants(stem)
    return flags[-3] and not flags[-2] and flags[-1] and stem[-1] not in "wxy"


# Suffix rules of steps 2, 3 and 4, as published; within a step the longest match applies.
_STEP2 = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize",
    "abli": "able", "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous",
    "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive",
    "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
}
_STEP3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
_STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for suffix in suffixes:
        if word.endswith(suffix) and (best is None or len(suffix) > len(best)):
            best = suffix
    return best


def porter_stem(word: str) -> str:
    """Stem one lower-case English word with the five steps of Porter's algorithm."""
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s") and len(w) > 1:  # a lone "s" stays: no word may end up empty
        w = w[:-1]
    # Step 1b
    cleanup = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed"):
        if _has_vowel(w[:-2]):
            w, cleanup = w[:-2], True
    elif w.endswith("ing"):
        if _has_vowel(w[:-3]):
            w, cleanup = w[:-3], True
    if cleanup:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Step 2 and step 3: (m>0) suffix replacements
    for rules in (_STEP2, _STEP3):
        suffix = _longest_suffix(w, rules)
        if suffix is not None and _measure(w[: -len(suffix)]) > 0:
            w = w[: -len(suffix)] + rules[suffix]
    # Step 4: (m>1) suffix removal; 'ion' also needs a stem ending in s or t
    suffix = _longest_suffix(w, _STEP4)
    if suffix is not None:
        stem = w[: -len(suffix)]
        if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


# ---------------------------------------------------------------- Russian (Snowball)

_RU_VOWELS = "аеиоуыэюя"

# Ending classes of the Snowball Russian stemmer. Endings of a "group 1" must follow
# 'а' or 'я', which stays in place.
_GERUND_1 = ("в", "вши", "вшись")
_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
              "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE_2 = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны",
           "ть", "ешь", "нно")
_VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл",
           "им", "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить",
           "ыть", "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
         "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы",
         "ь", "ию", "ью", "ю", "ия", "ья", "я")
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _regions(word: str) -> tuple[int, int]:
    """Start of RV (after the first vowel) and of R2, or the word length when absent."""
    n = len(word)
    rv = r2 = n
    i = 0
    while i < n and word[i] not in _RU_VOWELS:
        i += 1
    if i >= n:
        return rv, r2
    rv = i = i + 1
    for want_vowel in (False, True, False):
        while i < n and (word[i] in _RU_VOWELS) != want_vowel:
            i += 1
        if i >= n:
            return rv, r2
        i += 1
    return rv, i


def _strip(word: str, limit: int, plain=(), after_a=()) -> str | None:
    """Remove the longest listed ending lying at or after ``limit``, or return None.

    An ending from ``after_a`` also needs 'а' or 'я', at or after ``limit``, before it.
    When the longest ending's condition fails nothing is removed.
    """
    best, conditional = None, False
    for group, needs_a in ((plain, False), (after_a, True)):
        for ending in group:
            if word.endswith(ending) and len(word) - len(ending) >= limit:
                if best is None or len(ending) > len(best):
                    best, conditional = ending, needs_a
    if best is None:
        return None
    start = len(word) - len(best)
    if conditional and not (start - 1 >= limit and word[start - 1] in "ая"):
        return None
    return word[:start]


def russian_stem(word: str) -> str:
    """Stem one lower-case Russian word; words without Cyrillic vowels come back unchanged."""
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    # Step 1
    stripped = _strip(w, rv, _GERUND_2, _GERUND_1)
    if stripped is not None:
        w = stripped
    else:
        reflexive = _strip(w, rv, _REFLEXIVE)
        if reflexive is not None:
            w = reflexive
        adjective = _strip(w, rv, _ADJECTIVE)
        if adjective is not None:
            participle = _strip(adjective, rv, _PARTICIPLE_2, _PARTICIPLE_1)
            w = participle if participle is not None else adjective
        else:
            for plain, after_a in ((_VERB_2, _VERB_1), (_NOUN, ())):
                stripped = _strip(w, rv, plain, after_a)
                if stripped is not None:
                    w = stripped
                    break
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3: a derivational ending lying wholly in R2
    stripped = _strip(w, max(r2, rv), _DERIVATIONAL)
    if stripped is not None:
        w = stripped
    # Step 4: superlative (then undouble н), or undouble н, or drop a soft sign
    tidy = _strip(w, rv, _SUPERLATIVE + ("н", "ь"))
    if tidy is not None:
        removed = w[len(tidy):]
        if removed in _SUPERLATIVE:
            w = tidy
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif removed == "н":
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        else:
            w = tidy
    return w
