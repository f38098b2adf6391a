"""English grammar priors used to initialize the part-of-speech model.

Tags follow the Penn Treebank where possible. Auxiliaries and a few other small classes have their
own tags because their transition probabilities differ. All weights are approximate percentages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import numpy as np

TAGS = {
    "NN": "noun",
    "NNS": "plural noun",
    "NNP": "name or symbol",
    "JJ": "adjective",
    "RB": "adverb",
    "DEG": "adverb of degree",
    "NOT": "negation",
    "VB": "plain verb",
    "VBZ": "verb in -s",
    "VBD": "past tense or participle",
    "VBG": "verb in -ing",
    "VBL": "linking verb",
    "MD": "modal",
    "BE": "form of 'be'",
    "HV": "form of 'have'",
    "DO": "form of 'do'",
    "DT": "article or possessive",
    "DEM": "determiner that can stand alone",
    "PRP": "subject pronoun",
    "PRO": "object pronoun",
    "IN": "preposition",
    "TO": "'to'",
    "RP": "particle",
    "CC": "coordinating conjunction",
    "WH": "question word or subordinating conjunction",
    "CD": "number",
    "POS": "possessive ending",
    "UH": "interjection",
    "$": "currency sign",
    ",": "pause",
    ".": "full stop",
    "SYM": "any other sign",
}
NOUN_TAGS = ("NN", "NNS", "NNP")

# Boundary state marking the start and end of a sentence.
EDGE = "EDGE"
STATES = (*TAGS, EDGE)

# Aliases for the tag distributions that start a noun phrase and end a clause.
PHRASES = {
    "np": "DT 37 DEM 10 NNP 13 NN 13 NNS 9 JJ 8 CD 7 $ 3",
    "end": ". 44 , 20 EDGE 18 CC 12 SYM 4 UH 2",
}

# Next-tag weights for each tag. The large weights after a currency sign make other tags unlikely.
TAG_TRANSITIONS = {
    "NN": "end 36 IN 19 NN 7 NNS 4 BE 7 VBZ 4 VBD 6 WH 4 TO 3 RB 3 MD 2 HV 1 POS 1 VBG 1 np 1",
    "NNS": "end 36 IN 19 VB 9 BE 8 VBD 6 RB 4 WH 4 TO 3 MD 3 HV 2 PRP 2 JJ 1 VBG 1 RP 1 VBL 1 np 3",
    "NNP": "end 34 IN 11 BE 9 NNP 7 NNS 6 VBD 7 VBZ 4 NN 3 POS 4 RB 3 TO 3 MD 2 HV 1 VBG 2 RP 1",
    "JJ": "NN 44 NNS 17 end 21 IN 6 TO 4 JJ 3 NNP 2 RB 1 WH 1 DEM 1",
    "RB": "end 24 VB 17 VBD 10 JJ 9 IN 8 np 11 VBG 4 VBZ 3 RB 3 PRP 4 BE 3 DEG 2 TO 2 WH 2 NOT 1",
    "DEG": "JJ 72 RB 16 DEM 6 VBD 4 DEG 1",
    "NOT": "VB 38 JJ 12 np 13 VBG 8 VBD 7 RB 7 BE 4 HV 3 DEG 3 VBL 2 end 4 IN 2 TO 1 PRP 1",
    "VB": "np 35 PRO 13 IN 10 TO 9 RP 7 end 11 RB 5 JJ 1 PRP 3 WH 3 VBG 2 DEG 1",
    "VBZ": "np 36 PRO 10 IN 13 TO 9 RP 6 end 11 RB 5 JJ 2 PRP 3 WH 3 VBG 2 DEG 1",
    "VBD": "np 30 IN 18 end 16 TO 10 PRO 9 RP 7 RB 6 PRP 2 WH 2 VBG 1 JJ 1 DEG 1",
    "VBG": "np 30 end 18 TO 15 IN 14 RP 8 PRO 7 RB 5 WH 2 JJ 1 DEG 1",
    "VBL": "JJ 42 IN 18 DEG 10 TO 8 VBD 7 np 6 RB 5 RP 3 end 2",
    "MD": "VB 52 BE 14 NOT 14 HV 6 RB 6 PRP 4 VBL 3 DO 2 end 2",
    "BE": "JJ 20 np 23 VBG 13 VBD 10 NOT 8 RB 8 DEG 6 IN 6 PRP 3 RP 3 end 3 TO 1 WH 1",
    "HV": "VBD 32 np 28 TO 11 BE 11 NOT 6 RB 6 PRO 3 PRP 2 end 2",
    "DO": "NOT 55 PRP 16 PRO 8 np 9 end 6 VB 3 RB 2",
    "DT": "NN 48 JJ 24 NNS 14 NNP 6 CD 2 DEG 2 VBD 1 VBG 1 $ 1 DEM 1",
    "DEM": "NN 22 NNS 14 BE 15 end 13 JJ 7 IN 9 DT 4 VBZ 3 VBL 2 MD 3 VBD 2 NNP 2 RB 3 VB 1",
    "PRP": "VB 29 BE 22 VBD 13 MD 10 HV 6 RB 7 DO 6 VBZ 5 VBL 3 DEM 1 IN 1 end 1",
    "PRO": "end 40 IN 15 np 12 TO 9 RP 9 RB 8 VB 3 WH 3 JJ 2 VBG 1",
    "IN": "np 81 PRO 9 VBG 4 WH 2 end 2 RB 1 IN 1",
    "TO": "VB 55 np 29 BE 7 PRO 3 HV 2 DO 2 VBL 2 end 1",
    "RP": "end 36 IN 22 np 24 TO 8 RB 6 WH 4",
    "CC": "np 43 PRP 20 VB 10 RB 8 VBD 6 JJ 3 VBG 2 WH 3 IN 2 BE 1 MD 1 NOT 1",
    "WH": "PRP 42 np 25 BE 9 DO 5 VBZ 5 VBD 4 MD 3 VB 2 TO 2 HV 1 RB 1 NOT 1 end 1",
    "CD": "end 34 NNS 28 NN 13 IN 8 SYM 6 JJ 4 TO 3 NNP 3 RB 1",
    "POS": "NN 50 NNS 22 JJ 20 NNP 3 CD 2 end 3",
    "UH": "end 55 PRP 15 VB 13 np 10 WH 4 UH 3",
    "$": "NNP 500 CD 500",
    ",": "np 30 PRP 20 CC 15 WH 8 RB 7 VB 5 IN 4 VBG 3 VBD 3 EDGE 3 NOT 1 UH 1 SYM 1",
    ".": "EDGE 93 . 4 SYM 3",
    "SYM": "np 35 end 35 SYM 10 PRP 6 VBD 5 IN 4 VB 3",
    EDGE: "np 35 PRP 23 VB 7 RB 6 WH 7 UH 4 CC 3 IN 3 VBD 3 VBG 3 DO 1 BE 1 MD 1 NOT 1 SYM 2",
}

# Smoothing weights, so any tag can follow any other and any word can take any tag or be a symbol.
RARE_FOLLOWER = 0.2
RARE_TAG = 0.0001
AS_SYMBOL = 0.5

# Closed-class words and some common adverbs, keyed by their tag weights.
FUNCTION_WORDS = {
    "DT 100": "a an the my your his its our their every each another whose",
    "DT 85 UH 15": "no",
    "DT 60 PRO 40": "her",
    "DEM 100": "this these those some any all both many such few several either neither none",
    "DEM 55 WH 45": "that",
    "DEM 55 DEG 35 RB 10": "more most less least much enough",
    "PRP 100": "i we they he she",
    "PRP 65 PRO 35": "you it u everyone everybody someone somebody anyone anybody nobody",
    "PRO 70 PRP 30": "everything something anything nothing",
    "PRO 100": "me him us them myself yourself himself herself itself ourselves themselves yours",
    "MD 99 NN 1": "can could will would shall should may might must cannot ca wo 'll 'd",
    "BE 100": "be am is are was were been being ai 'm 're",
    "BE 45 POS 50 HV 5": "'s",
    "HV 100": "have has had having 've",
    "DO 100": "do does did",
    "NOT 100": "not n't",
    "TO 100": "to gonna wanna gotta",
    "IN 100": """of at for from with without into onto under against between among during than
        across toward towards within upon via per despite beyond vs vs.""",
    "IN 88 RP 12": "in on by about over through around above below behind along inside outside",
    "IN 80 WH 20": "as after before since until till",
    "IN 65 VB 35": "like",
    "RP 85 IN 15": "up down out off",
    "RP 85 RB 10 NN 5": "away back ahead forward apart",
    "CC 100": "and or but nor plus &",
    "WH 100": """if because though although while unless whether when whenever where why what
        whatever which who whom""",
    "WH 65 DEG 35": "how",
    "DEG 50 WH 30 RB 20": "so",
    "DEG 90 RB 10": "very quite rather pretty extremely fairly super",
    "DEG 50 RB 50": "too really",
    "RB 100": """never always often sometimes just also still even already again here there now then
        ever soon maybe perhaps almost yet once twice later ago else instead anyway however
        together anymore somewhere anywhere everywhere nowhere far""",
    "RB 80 JJ 20": "only",
    "JJ 75 IN 25": "next last",
    "RB 80 NN 20": "today tomorrow yesterday tonight",
    "UH 100": "yes yeah yep nope oh ah hey hi hello wow ok okay please thanks lol lmao haha hm",
    "CD 65 NN 35": "one",
    "CD 100": "zero two three four five six seven eight nine ten hundred thousand million billion",
    "$ 100": "$ € £",
}

# Frequent open-class words. The -s forms of the nouns and verbs are generated by rule.
VERBS = """go make take see know think come give find tell ask try leave keep let begin bring write
    read say speak mean want believe happen lose pay meet include continue learn understand follow
    add spend win remember consider buy sell wait send expect build sit stand hear eat agree decide
    explain receive allow forget seek choose die live hold"""
IRREGULAR_PAST = """went gone made took taken saw seen knew known thought came gave given found told
    left kept began begun brought wrote written said spoke meant lost paid met spent won bought sold
    sent built sat stood heard ate held ran fell fallen rose risen broke broken done forgot chose"""
NOUNS = """time year month week day night morning evening hour minute way thing man woman child life
    world school family friend wife husband country city problem part case company system program
    question government number home house room area money story fact lot eye word business side kind
    head service father mother power game end member law car name idea body information level office
    door person history party result reason market price stock bank value loss news account"""
NOUNS_AND_VERBS = """work call use need help show play run move change watch stop start turn love
    point line report share trade order cost offer fall rise drop cut check return talk bet post
    put pump dump"""
# In market discussions these plurals refer to contracts and figures, and are almost never verbs.
MARKET_PLURALS = "puts calls shares options futures earnings holdings"
ADJECTIVES = """good better best bad worse worst big small large little new old young great real
    first second long short high higher low lower own other same different right wrong
    whole full free true sure able easy hard early late important possible strong weak happy dead
    open close near clear cheap rich poor hot cold black white red green blue"""
LINKING_VERBS = """seem seems seemed look looks looked feel feels felt sound sounds become becomes
    became stay stays stayed remain remains remained"""

# Consonant clusters allowed before (onset) and after (coda) the vowel of an English syllable.
_ONSET = (
    "(?:s?[cp][lr]|[bfg][lr]|s?tr|[dw]r|[cgprstw]h|[cpst]hr|sch|s[cklmnptw]|[dt]w|s?qu|kn|ps(?=y)"
    "|[^aeiouq])"
)
_CODA = (
    "(?:[lr][bcdfgklmnpt]|[lnrt]?ch|[lr]?sh|(?:[dflnprw]|ng|rm)?th|n[cdgknt]|m[bnp]|s[kmpst]|ght?"
    "|(?:[bcfpx]|rs|mp|nc)t|ck|ff|gg|gn|ph|rld|thm|w[dkln]|zz|[^aeiouq])"
)
_UNPRONOUNCEABLE = (
    rf"(?!{_ONSET}?[aeiouy])|(?!.*[aeiouy]{_CODA}?s?$)|(?=.*(?:aa|ii|uu|q[^u]))"
)

# Tag weights for out-of-vocabulary words. The first pattern matching the whole word is used.
SHAPES = {
    r"[.!?…。！？]+": ". 100",
    r"[,;:–—-]": ", 100",
    r"\d[\d.,:/]*[a-z]{0,2}": "CD 100",
    r"(?:[\W_].*)?": "SYM 100",
    r".*[\d.].*|[^a-z]+|.+-.": "NNP 85 NN 10 JJ 5",
    rf"(?:{_UNPRONOUNCEABLE})[a-z]+": "NNP 91 NN 7 JJ 1 VB 1",
    r".{3,}ly": "RB 85 JJ 9 NN 4 VB 1 NNP 1",
    r".*[aeiouy].*ing": "VBG 80 NN 12 JJ 7 NNP 1",
    r".{2,}[^e]ed": "VBD 88 JJ 11 NNP 1",
    r".{2,}(?:ion|ment|ness|ity|ism|ist|[ae]nce|ship|age|ure|or|ery|um)": "NN 88 NNP 5 VB 4 JJ 3",
    r".{2,}(?:ous|ful|ish|[ai]ble|less|ive)": "JJ 88 NN 7 VB 4 NNP 1",
    r".{3,}(?:al|ic|est|[ae]nt|ary)|.+-.+": "JJ 45 NN 43 NNP 7 VB 5",
    r".{3,}(?:ize|ify|ate)": "VB 60 NN 22 JJ 15 NNP 3",
    r".{3,}er": "NN 68 JJ 17 VB 8 NNP 7",
    r".{3,}(?:ing|ion|ment|itie|ist|[ae]nce|[eo]r)s": "NNS 97 VBZ 1 NNP 2",
    r".{2,}[^isu]s": "NNS 76 VBZ 20 NNP 4",
    r".*": "NN 48 VB 18 JJ 16 NNP 14 RB 2 VBD 2",
}
_SHAPE = re.compile("|".join(f"({pattern})" for pattern in SHAPES), re.DOTALL)


def fold(token: str) -> str:
    """Normalize a token for lookup: strip whitespace, case-fold and standardize apostrophes."""
    return token.strip().upper().casefold().replace("’", "'")


def get_shape_index(word: str) -> int:
    """Return the index of the first SHAPES pattern matching a normalized word."""
    return _SHAPE.fullmatch(word).lastindex - 1


def transitions() -> np.ndarray:
    """Return the transition probability matrix over STATES, indexed by [current, next]."""
    weights = (
        np.array([_parse_weights(TAG_TRANSITIONS[state]) for state in STATES])
        + RARE_FOLLOWER
    )
    return weights / weights.sum(axis=1, keepdims=True)


def compute_tag_probabilities(words: list[str]) -> np.ndarray:
    """Return tag probabilities: one row per SHAPES pattern, then one per normalized word."""
    shape_weights = [_parse_weights(spec) for spec in SHAPES.values()]
    word_weights = (
        lexicon()[word] if word in lexicon() else shape_weights[get_shape_index(word)]
        for word in words
    )
    weights = np.array([*shape_weights, *word_weights])[:, : len(TAGS)] + RARE_TAG
    return weights / weights.sum(axis=1, keepdims=True)


@cache
def lexicon() -> dict[str, np.ndarray]:
    """Return the tag weights for each word in the built-in vocabulary."""
    words_by_spec = {
        **FUNCTION_WORDS,
        "VB 95 NN 5": VERBS,
        "VBZ 88 NNS 12": _add_s_suffix(VERBS),
        "VBD 97 JJ 3": IRREGULAR_PAST,
        "NN 97 VB 3": NOUNS,
        "NNS 97 VBZ 3": f"{_add_s_suffix(NOUNS)} people men women children",
        "NN 50 VB 50": NOUNS_AND_VERBS,
        "NNS 65 VBZ 35": _add_s_suffix(NOUNS_AND_VERBS),
        "NNS 2000": MARKET_PLURALS,
        "JJ 90 RB 5 NN 3 VB 2": ADJECTIVES,
        "VBL 95 NN 5": LINKING_VERBS,
        "VB 55 VBD 20 VBL 25": "get gets got gotten",
    }
    word_weights = defaultdict(lambda: _parse_weights(f"NNP {AS_SYMBOL}"))
    for spec, words in words_by_spec.items():
        for word in words.split():
            word_weights[word] = word_weights[word] * word.isalpha() + _parse_weights(
                spec
            )
    return dict(word_weights)


def _parse_weights(spec: str) -> np.ndarray:
    """Parse alternating names and percentages into a weight vector over STATES."""
    weights = np.zeros(len(STATES))
    parts = spec.split()
    for name, weight in zip(parts[::2], map(float, parts[1::2])):
        if name in PHRASES:
            weights += weight / 100 * _parse_weights(PHRASES[name])
        else:
            weights[STATES.index(name)] += weight
    return weights


def _add_s_suffix(words: str) -> str:
    stems = re.sub(r"(?<=[^aeiou])y\b", "ie", words)
    return " ".join(
        re.sub(r"(s|x|o|[cs]h)$", r"\1e", stem) + "s" for stem in stems.split()
    )
