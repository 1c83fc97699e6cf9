"""Toxic texts, found also behind disguised spelling.

A disguised word is taken as a word sent through a noisy channel that swaps letters for
digits and signs, repeats them or pulls them apart. A letter model counted over the whole
corpus and the Viterbi algorithm restore the likeliest word. Where short pieces follow each
other, a second lattice chooses which of the white space between them parts words. The
restored texts are scored by a logistic regression on word stems, fitted on all labelled
documents.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored, table

# Stems in the model.
MODEL_STEMS = 300
# A stem must occur in this many toxic documents, and a likelihood-ratio test must set it apart
# by this many standard deviations.
STEM_DOCUMENTS = 5
STEM_DEVIATION = 5.0
# Stems that are compared with the other documents at once, and that a task counts before it
# passes the counts on.
STEMS_AT_ONCE = 200_000
STEMS_HELD = 500_000
# Words that a task remembers its findings on.
WORDS_HELD = 100_000
# Letters of the texts that are searched for stems at once.
LETTERS_AT_ONCE = 50_000
# Labelled ids that are looked through for each text.
LABELS_TOGETHER = 100

# Letters that a digit or sign is written for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
# Words of the labelled documents that the lattice over white space knows, and the longest piece it joins.
KNOWN_WORDS = 50_000
PIECE = 4
# Costs in nats of a word it does not know: for each letter, and for each piece of several letters.
NEW_LETTER, NEW_PIECE = 3.3, 3.0
# Costs in nats: reading a sign as a letter, passing over a sign, passing over a repeated letter.
SWAP, SKIP, REPEAT = 1.0, 6.0, 1.0

_LATIN = 0x250
# Letter codes: 0 for what stands between words, 1 to 26 for a to z, 27 for any other letter.
_CODE = np.array([ord(c) - 96 if "a" <= c <= "z" else 27 * c.isalpha() for c in map(chr, range(_LATIN + 1))])
_CODE[_LATIN] = 27
_CODES = 28
_CODE_OF = _CODE.tolist()

_DISGUISED = re.compile(r"(\w)\1\1|\w \w|[^\W\d_][^\w\s]+\w|[^\W\d_]\d|\d[^\W\d_]|[@$!|+€£(][^\W\d_]|[^\W\d_][@$](?![^\w])")
_EDGES = ".,;:!?*#%&|<>()[]{}\"'«»“”„…-_~/\\="
# Signs read as letters, i and l as one; and letters that may be left out among them.
_ALIKE = str.maketrans({"l": "i"} | {sign: letters[0] for sign, letters in READINGS.items()} | {"£": "i"})
_DOUBLE, _TRIPLE = re.compile(r"(.)\1"), re.compile(r"(.)\1\1")
_DECORATION = re.compile(r"([^\w\s])\1\1+$")
# Runs of words of one character, marked 1.
_SINGLE = re.compile("11+")
# White space between the words that are counted as known.
_WHITE = re.compile(r"[\x20\x09-\x0D]+")
# What a character is: white space, a letter, a sign around words, or any other.
_SPACE, _LETTER, _EDGE, _OTHER = range(4)
_CHARS = np.array(
    [_SPACE if c.isspace() else _LETTER if c.isalpha() else _EDGE if c in _EDGES else _OTHER for c in map(chr, range(0x10000))] + [_OTHER], np.uint8
)


def letter_code(letter: str) -> int:
    return _CODE_OF[min(ord(letter), _LATIN)]


def _count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(_CODES**3, np.int64)
    for batch in batches:
        for text in batch["text"].dropna():
            points = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), np.uint32)
            code = _CODE[np.minimum(points, _LATIN)]
            triples = (code[:-2] * _CODES + code[1:-1]) * _CODES + code[2:]
            counts += np.bincount(triples, minlength=_CODES**3)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"letters": seen, "n": counts[seen]})


def letter_costs(documents: DataFrame) -> np.ndarray:
    """Cost in nats of each letter after the two before it, counted over all texts.

    Each task sends one row per letter triple it has seen, 21,952 at most.
    """
    rows = documents.select("text").mapInPandas(_count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n"))
    counts = np.zeros(_CODES**3)
    for letters, n in rows.collect():
        counts[letters] = n
    counts = counts.reshape(_CODES, _CODES, _CODES)
    pairs = counts.sum(axis=0) + 0.1
    known = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * known) / (counts.sum(axis=2, keepdims=True) + 5))


def restore_word(seen: str, costs: np.ndarray | list) -> str:
    """The likeliest word behind a disguised one: the cheapest path through its readings.

    Paths that end in the same two letters are compared at every character and only the
    cheapest goes on. A path is its last two letters and a link to what came before.
    """
    paths, before = {(0, 0): (0.0, "", None)}, ""
    for char in seen:
        letters = [(char, 0.0)] if char.isalpha() else [(c, SWAP) for c in READINGS.get(char, "")]
        skip = REPEAT if char == before else SKIP if letters else 0.0
        following: dict[tuple[int, int], tuple[float, str, tuple | None]] = {}
        for (first, second), (cost, tail, word) in paths.items():
            steps = [
                ((second, code := letter_code(c)), cost + swap + costs[first][second][code], tail[-1:] + c, (word, c))
                for c, swap in letters if tail != c + c  # no word has a letter three times in a row
            ]
            if not char.isalpha() or char == before:
                steps.append(((first, second), cost + skip, tail, word))
            elif not steps:
                steps.append(((first, second), cost + REPEAT, tail, word))
            for state, *longer in steps:
                if state not in following or longer[0] < following[state][0]:
                    following[state] = tuple(longer)
        paths, before = following, char
    *_, word = min(((cost + costs[first][second][0], first, second, word) for (first, second), (cost, _, word) in paths.items()), key=lambda p: p[:3])
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


class Remembered(dict):
    """What ``find`` gives for each word, kept for up to ``WORDS_HELD`` words at a time."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, word: str):
        if len(self) >= WORDS_HELD:
            self.clear()
        found = self[word] = self.find(word)
        return found


def restorer(costs: np.ndarray):
    """A function from a lower-case word to its plain form that remembers recent disguised words."""
    costs = costs.tolist()  # single numbers are read faster from lists

    @lru_cache(maxsize=50_000)
    def undisguise(word: str) -> str:
        return restore_word(word, costs)

    def restore(word: str) -> str:
        if not word.isalpha():
            word = word.strip(_EDGES)
        if word.isalpha():
            return undisguise(word) if _TRIPLE.search(word) else word
        word = _DECORATION.sub("", word).strip(_EDGES)
        return undisguise(word) if _DISGUISED.search(word) else word

    return restore


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()

    def counted() -> pd.DataFrame:
        rows = [(word, n) for word, n in counts.items() if word.isalpha()]
        return pd.DataFrame(rows, columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    for batch in batches:
        for text in batch["text"].dropna():
            counts.update(set(_WHITE.split(text.lower())))
            if len(counts) > WORDS_HELD:
                yield counted()
                counts.clear()
    yield counted()


def common_words(texts: DataFrame) -> dict[str, int]:
    """The words that the most texts hold, with the number of these texts."""
    counts = texts.select("text").mapInPandas(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict(counts.where(F.col("n") >= STEM_DOCUMENTS).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect())


def word_costs(texts_with: dict[str, int]) -> dict[str, float]:
    """Cost in nats of each word."""
    total = sum(texts_with.values())
    return {word: math.log(total / n) for word, n in texts_with.items()}


def piece(word: str) -> str:
    """A word without the signs around it; a single sign that may stand for a letter stays."""
    return word if word.isalnum() or word in READINGS else word.strip(_EDGES)


def stretch(words: list[str]) -> tuple[str, ...]:
    """The pieces of a run of short words; of one repeated in a row two are kept."""
    run: list[str] = []
    for word in map(piece, words):
        if word and not (len(run) > 1 and run[-1] == run[-2] == word):
            run.append(word)
    return tuple(run)


def joiner(restore, known: dict[str, float], heads: set[str] | None = None):
    """A function from a stretch of pieces to the words that white space pulls apart in it.

    The white space between two pieces parts two words or lies within one; the cheapest way
    to read the whole stretch decides. With ``heads``, a stretch is passed over if no word
    in it can begin with one of them.
    """
    reach = 2 * max(16, *map(len, known)) if known else 32
    alike = {head.translate(_ALIKE) for head in heads or ()}
    lengths = sorted(set(map(len, alike)))

    def telling(pieces: tuple[str, ...]) -> bool:
        seen, at = "".join(pieces), 0
        letters = seen.translate(_ALIKE)
        if not letters.isalpha() or (_TRIPLE if seen.isalpha() else _DOUBLE).search(letters):
            return not seen.isdigit()
        for piece in pieces:
            for length in lengths:
                if letters[at : at + length] in alike:
                    return True
            at += len(piece)
        return False

    @lru_cache(maxsize=20_000)
    def read(pieces: tuple[str, ...]) -> list[str]:
        whole = "".join(pieces)
        plain = whole.isalpha() and not _TRIPLE.search(whole)
        best = [(0.0, 0, "")]
        for end in range(1, len(pieces) + 1):
            seen, parts, cheapest = "", 0, (math.inf, 0, "")
            for start in range(end - 1, -1, -1):
                seen, parts = pieces[start] + seen, parts + (len(pieces[start]) > 1)
                if len(seen) > reach:
                    break
                word = seen if plain else restore(seen)
                cost = known.get(word)
                if cost is None:
                    cost = NEW_LETTER * len(word) + NEW_PIECE * max(parts, 1)
                if best[start][0] + cost < cheapest[0]:
                    cheapest = best[start][0] + cost, start, word
            best.append(cheapest)
        words, end = [], len(pieces)
        while end:
            _, start, word = best[end]
            if end - start > 1:
                words.append(word)
            end = start
        return words

    return lambda pieces: read(pieces) if len(pieces) > 1 and (heads is None or telling(pieces)) else ()


def splitter(whole: dict[str, str]):
    """What telling words pulled apart by one white space can end with, and functions that tell
    whether a word may begin or end one and which one two neighbours make, if any.

    ``whole`` is made by :func:`whole_words`. Only whole words count, as two neighbours often
    begin like one by chance.
    """
    endings = {""} | {seen.translate(_ALIKE)[n:] for seen, word in whole.items() if word for n in range(1, len(seen))}

    def opens(word: str) -> bool:
        return (word if word.isalpha() else word.strip(_EDGES).translate(_ALIKE)) in whole

    def closes(word: str) -> bool:
        return word.rstrip(_EDGES).translate(_ALIKE) in endings

    def joined(first: str, second: str) -> str | None:
        seen = (first + second).strip(_EDGES)
        return opens(first) and (whole.get(seen) or whole.get(seen.translate(_ALIKE))) or None

    return endings, opens, closes, joined


def whole_words(index: dict[str, int]) -> dict[str, str]:
    """The whole words among the stems, under themselves and under their letters read alike.

    Their beginnings are there too, with an empty word.
    """
    words = {seen: stem[1:] for stem in index if stem[0] == "^" for seen in (stem[1:].translate(_ALIKE), stem[1:])}
    return {word[:n]: "" for word in words for n in range(1, len(word))} | words


def stems(word: str) -> list[str]:
    """The word itself, marked by ``^``, and its beginnings of four to eight letters."""
    return [f"^{word}", *(word[:n] for n in range(4, min(len(word), 9)))]


def stem_heads(index: Iterable[str]) -> set[str]:
    """The first letters, four at most, of the words that have one of the stems."""
    return {stem.removeprefix("^")[:4] for stem in index}


def _count_stems(costs: np.ndarray, known: dict[str, float], wanted: set[str] | None):
    """Documents per stem; only ``wanted`` stems, or all for None.

    Of the words pulled apart, those in single letters count here. A task numbers the stems it
    meets, so that a text's stems are one array of numbers.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = restorer(costs)
        join = joiner(restore, known)
        begun = {stem.removeprefix("^")[:n] for stem in wanted or () for n in range(1, 9)}
        numbers: dict[str, int] = {}
        counts, place = np.zeros(1024, np.int64), np.zeros(1024, np.int64)

        def found(word: str) -> bytes:
            """The numbers of a word's stems, four bytes each."""
            plain = restore(word)
            if not plain or wanted is not None and plain[:4] not in begun:
                return b""
            if wanted is None:
                own = stems(plain)
            elif plain[:6] in begun:
                own = [s for s in stems(plain) if s in wanted]
            else:  # only its beginnings of four and five letters can be wanted
                own = [s for s in (plain[:4], plain[:5]) if s in wanted]
            return array("i", [numbers.setdefault(s, len(numbers)) for s in own]).tobytes() if own else b""

        found_in, sizes = Remembered(found), Remembered(lambda word: "-" if len(piece(word)) > 1 else "1")

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"stem": list(numbers), "n": counts[: len(numbers)]}).astype({"stem": "str"}).query("n > 0")

        for batch in batches:
            for text in batch["text"]:
                words = (text or "").lower().split()
                kinds = ["-" if len(word) > 1 and word.isalnum() else sizes[word] for word in words]
                runs = _SINGLE.finditer("".join(kinds))
                apart = chain.from_iterable(join(stretch(words[run.start() : run.end()])) for run in runs)
                own = np.frombuffer(b"".join(map(found_in.__getitem__, {*words, *apart})), np.int32)
                if len(numbers) > len(counts):
                    counts, place = (np.append(a, np.zeros(len(numbers), np.int64)) for a in (counts, place))
                # Of equal numbers only the last stays at its place, so each counts once.
                order = np.arange(len(own))
                place[own] = order
                counts[own[place[own] == order]] += 1
                if len(numbers) > STEMS_HELD:
                    yield counted()
                    numbers.clear()
                    found_in.clear()
                    counts[:] = 0
        yield counted()

    return count


def _stem_counts(texts: DataFrame, costs: np.ndarray, known: dict[str, float], wanted: set[str] | None) -> DataFrame:
    count = _count_stems(costs, known, wanted)
    return texts.select("text").mapInPandas(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


# Stands between texts that are searched at once: a long word that no telling word has a part of.
_BETWEEN = f" {'\0' * (PIECE + 1)} "


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Beginnings:
    """Tells from four letters and a number whether they may be among the given ones.

    It never misses one, and takes few others for one.
    """

    def __init__(self, words: Iterable[tuple[str, int]]):
        self.marked = np.zeros(1 << 18, bool)
        for word, number in words:
            letters = code_points(word[:4].ljust(4, "\0"))
            self.marked[self.place(letters[:, None], np.array([number]))] = True

    @staticmethod
    def place(letters, numbers: np.ndarray) -> np.ndarray:
        key = numbers.astype(np.uint32)
        for letter in letters:
            key = key * np.uint32(0x01000193) + letter
        return key * np.uint32(0x9E3779B1) >> np.uint32(14)

    def among(self, letters, numbers: np.ndarray) -> np.ndarray:
        return self.marked[self.place(letters, numbers)]


def stem_finder(costs: np.ndarray, known: dict[str, float], index: dict[str, int]):
    """A function from a text to the count of each stem of the model, under the stem's number."""
    find = stems_finder(costs, known, index)
    return lambda text: next(find([text]))


def stems_finder(costs: np.ndarray, known: dict[str, float], index: dict[str, int]):
    """A function from texts to the counts of the model's stems in each, under the stems' numbers.

    Most words are told from all telling ones by their letters alone. This is done on the code
    points of several texts at once; only the few suspect places get a closer look.
    """
    if not index:
        return lambda texts: (Counter() for _ in texts)
    heads, restore = stem_heads(index), restorer(costs)
    join, whole = joiner(restore, known, {stem.removeprefix("^") for stem in index}), whole_words(index)
    endings, opens, closes, joined = splitter(whole)
    alike = {head.translate(_ALIKE) for head in heads}
    lengths = sorted({len(head) for head in alike})
    telling_heads = Beginnings((head, 0) for head in alike)
    parts = Beginnings((part, len(part)) for part in {p.translate(_ALIKE) for p in endings.union(whole)})

    def telling(word: str) -> tuple[int, ...]:
        plain = restore(word)
        return tuple(index[s] for s in stems(plain) if s in index) if plain[:4] in heads else ()

    def judge(word: str) -> tuple[tuple[int, ...], bool, bool, bool, bool]:
        """The stems of a word, whether it may end or begin a longer one that white space pulls
        apart, and whether it is a short piece, and one with signs for letters."""
        part, long = piece(word), len(word) > PIECE
        return telling(word), long and closes(word), long and opens(word), len(part) <= PIECE, 0 < len(part) <= PIECE and not part.isalpha()

    judged = Remembered(judge)

    def suspects(text: str) -> tuple[np.ndarray, np.ndarray, list[tuple], list[tuple[int, int]]]:
        """Where the words of a text begin and end, what is found on those that need a look, and which runs of short ones do."""
        points = code_points(f" {text}    ")
        chars = _CHARS[np.minimum(points, 0x10000)]
        filled, letter = chars != _SPACE, chars == _LETTER
        starts, ends = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1, np.flatnonzero(filled[:-1] & ~filled[1:]) + 1
        if not len(starts):
            return starts, ends, [], []
        points = np.where(points == ord("l"), np.uint32(ord("i")), points)
        before = np.cumsum(letter, dtype=np.int32)
        size = before[ends] - before[starts - 1]

        # Words that are more than letters with signs behind, and those with a letter three times in a row.
        odd = size == 0
        mixed = np.flatnonzero((chars[1:] == _OTHER) | letter[1:] & filled[:-1] & ~letter[:-1]) + 1
        odd[np.searchsorted(starts, mixed, "right") - 1] = True
        same = points[1:] == points[:-1]
        odd[np.searchsorted(starts, np.flatnonzero(same[1:] & same[:-1] & letter[2:]), "right") - 1] = True

        first = [np.where(size > i, points[starts + i], np.uint32(0)) for i in range(4)]
        look = telling_heads.among(first, np.zeros(1)) | (ends - starts > PIECE) & parts.among(first, size)
        short, signs = size <= PIECE, []
        looks = []
        places = np.flatnonzero(look | odd)
        pieces = []
        for at, start, end in zip(places.tolist(), (starts[places] - 1).tolist(), (ends[places] - 1).tolist()):
            told, ending, beginning, is_piece, sign = judged[text[start:end]]
            pieces.append(is_piece)
            if told or ending or beginning:
                looks.append((at, told, ending, beginning))
            if sign:
                signs.append(at)
        short[places] = pieces

        # The letters of the short words without what is between them; a long word is a zero.
        kept = letter[starts[0] :] & np.repeat(short, np.diff(starts, append=len(points)))
        kept[starts[~short] - starts[0]] = True
        points[starts[~short]] = 0
        letters = np.append(points[starts[0] :][kept], np.zeros(4, np.uint32))
        begins = (np.cumsum(kept) - kept)[starts - starts[0]]
        hidden = np.zeros(len(starts), bool)
        for length in lengths:
            hidden |= telling_heads.among([letters[begins + i] if i < length else np.uint32(0) for i in range(4)], np.zeros(1))
        same = letters[1:] == letters[:-1]
        hidden[np.searchsorted(begins, np.flatnonzero(same[1:] & same[:-1] & (letters[2:] > 0)), "right") - 1] = True
        hidden[signs] = True
        places = np.flatnonzero(hidden & short)
        long = np.concatenate([[-1], np.flatnonzero(~short), [len(short)]])
        behind = np.searchsorted(long, places)
        runs = {(a + 1, b) for a, b in zip(long[behind - 1].tolist(), long[behind].tolist()) if b - a > 2}
        return starts - 1, ends - 1, looks, sorted(runs)

    def find(texts: list[str]) -> list[Counter]:
        text, found = _BETWEEN.join(texts), [Counter() for _ in texts]
        begins = list(accumulate((len(t) + len(_BETWEEN) for t in texts), initial=0))
        starts, ends, looks, runs = suspects(text)

        def words(first: int, end: int) -> list[str]:
            return [text[a:b] for a, b in zip(starts[first:end].tolist(), ends[first:end].tolist())]

        def note(at: int, told: tuple[int, ...]) -> None:
            if told:
                found[bisect_right(begins, starts[at]) - 1].update(told)

        for at, told, ending, beginning in looks:
            note(at, told)
            # Two short pieces are left to the lattice.
            pairs = [words(at - 1, at + 1)] if ending and at and ends[at - 1] - starts[at - 1] <= PIECE else []
            if beginning and at + 1 < len(starts):
                pairs.append(words(at, at + 2))
            for pair in pairs:
                if hidden := joined(*pair):
                    note(at, telling(hidden))
        for first, end in runs:
            for word in join(stretch(words(first, end))):
                note(first, telling(word))
        return found

    def find_all(texts: Iterable[str | None]) -> Iterator[Counter]:
        some, size = [], 0
        for text in texts:
            some.append((text or "").lower())
            size += len(some[-1])
            if size > LETTERS_AT_ONCE:
                yield from find(some)
                some, size = [], 0
        yield from find(some)

    return find_all


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, columns: Iterable[str] = ("text",)) -> DataFrame:
    """``(label, text)`` of every labelled document; equal texts of a label count once.

    Other ``columns`` can stand for the text, such as its checksum and what was found in it.

    The ids of each label go to the texts, packed in groups of about a hundred, which takes
    little more than the ids themselves. So only labelled texts are moved.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    groups = known.count() // LABELS_TOGETHER + 1
    id_type = documents.schema["doc_id"].dataType
    doc_id = F.col("doc_id").cast(id_type)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    packed = known.select(doc_id.alias("doc_id"), F.col(label).cast("int").alias("label")).groupBy(group, "label")
    packed = packed.agg(F.collect_set("doc_id").alias("ids"))
    texts = documents.select("doc_id", *columns, group)
    return texts.join(F.broadcast(packed), "group").where(F.array_contains("ids", F.col("doc_id"))).select("label", *columns).distinct()


def deviation(seen: int, elsewhere: int, toxic: int, clean: int) -> float:
    """Standard deviations by which a stem of ``seen`` toxic and ``elsewhere`` clean texts sets the toxic ones apart."""
    expected = (seen + elsewhere) * toxic / (toxic + clean)
    if seen <= expected:
        return 0.0
    others = elsewhere * math.log(elsewhere / (seen + elsewhere - expected)) if elsewhere else 0.0
    return math.sqrt(2 * max(0.0, seen * math.log(seen / expected) + others))


def promising_stems(bad: dict[str, int], texts_with: dict[str, int], toxic: int, clean: int) -> set[str]:
    """The stems that may still set the toxic texts apart clearly, once the clean ones are counted.

    ``bad`` tells how many toxic texts have a stem, and ``texts_with`` how many texts at least
    hold a word. A stem is in all texts with one of its words, and the more clean texts have it,
    the less it deviates.
    """
    least: dict[str, int] = {}
    for word, n in texts_with.items():
        if not _TRIPLE.search(word):
            for stem in stems(word):
                least[stem] = max(n, least.get(stem, 0))
    return {stem for stem, seen in bad.items() if deviation(seen, max(0, least.get(stem, 0) - seen), toxic, clean) >= STEM_DEVIATION}


def telling_stems(known: DataFrame, toxic: int, clean: int, costs: np.ndarray, texts_with: dict[str, int], size: int) -> list[str]:
    """The ``size`` stems that set the toxic texts apart most, of all that do so clearly.

    Stems are compared in groups, the most frequent in toxic texts first. A stem of n toxic
    texts deviates most if no other text has it; once that is too little, the rest is done.
    Clean texts are searched only for stems that :func:`promising_stems` leaves.
    """
    words = word_costs(texts_with)
    common = stored(_stem_counts(known.where("label = 1"), costs, words, None).where(F.col("n") >= STEM_DOCUMENTS), "toxic-stems")
    best: list[tuple[float, str]] = []
    rest = common
    while True:
        bad = dict(rest.orderBy(F.desc("n"), "stem").limit(STEMS_AT_ONCE).collect())
        if not bad:
            break
        if promising := promising_stems(bad, texts_with, toxic, clean):
            good = dict(_stem_counts(known.where("label = 0"), costs, words, promising).collect())
            best += [(-deviation(bad[stem], good.get(stem, 0), toxic, clean), stem) for stem in promising]
        best = sorted(b for b in best if -b[0] >= STEM_DEVIATION)[:size]
        last, n = list(bad.items())[-1]
        least = -best[-1][0] if len(best) == size else STEM_DEVIATION
        if len(bad) < STEMS_AT_ONCE or math.sqrt(2 * n * math.log((toxic + clean) / toxic)) < least:
            break
        rest = common.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("stem") > last)))
    return [stem for _, stem in best]


def fit_weights(found: DataFrame, toxic: int, clean: int, size: int) -> np.ndarray:
    """Weights and, last, bias of a logistic regression in which both labels weigh the same.

    ``found`` has a row ``(label, stems, counts)`` for each text. Texts with the same stems are
    one row of the regression, which weighs as much as they do. These rows are stored, as the
    regression reads them several times.
    """
    vector = F.udf(lambda stems, counts: Vectors.sparse(size, stems, np.log1p(counts)), VectorUDT())
    share = F.when(F.col("label") == 1, 0.5 / toxic).otherwise(0.5 / clean) * (toxic + clean)
    alike = stored(found.groupBy("label", "stems", "counts").agg(F.count(F.lit(1)).alias("n")), "toxicity-evidence")
    rows = alike.coalesce(found.sparkSession.sparkContext.defaultParallelism).select(
        F.col("label").cast("double").alias("label"), vector("stems", "counts").alias("features"), (F.col("n") * share).alias("weight")
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, tol=1e-10).fit(rows)
    return np.append(model.coefficients.toArray(), model.intercept)


def learn_stems(documents: DataFrame, labels: DataFrame, size: int):
    """``(letter costs, word costs, stem index)`` learned from all texts and all labels, the
    labelled texts, and the numbers of toxic and of clean ones.

    Equal texts of a label count once. If either label is missing, there are no stems.
    """
    costs = letter_costs(documents)
    known = stored(labelled_texts(documents, labels, "toxic"), "toxicity-labelled")
    totals = dict(known.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return (costs, {}, {}), known, toxic, clean
    texts_with = common_words(known)
    index = {stem: i for i, stem in enumerate(telling_stems(known, toxic, clean, costs, texts_with, size))}
    return (costs, word_costs(texts_with), index), known, toxic, clean


def no_evidence(toxic: int, clean: int) -> np.ndarray:
    """The bias of a model without stems: no text is taken for toxic, however many of the labels are."""
    return np.array([math.log(min((toxic + 0.5) / (clean + 0.5), 0.9))])


def with_stems(texts: DataFrame, costs: np.ndarray, known: dict[str, float], index: dict[str, int]) -> DataFrame:
    """The rows with the numbers of the model's stems in ``text``, and how often each is there."""

    @pandas_udf("stems array<int>, counts array<int>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = stems_finder(costs, known, index)
        for batch in batches:
            found = [sorted(stems.items()) for stems in find(batch)]
            yield pd.DataFrame({"stems": [[i for i, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]})

    return texts.withColumn("found", search("text")).select(*texts.columns, "found.stems", "found.counts")


def learn_toxicity(documents: DataFrame, labels: DataFrame, size=MODEL_STEMS):
    """``(letter costs, word costs, stem index, weights)`` learned from all texts and all labels.

    If no stem stands out, the model has none and scores every text alike.
    """
    model, known, toxic, clean = learn_stems(documents, labels, size)
    *_, index = model
    if not index:
        return *model, no_evidence(toxic, clean)
    found = with_stems(known.where("label IN (0, 1)"), *model).select("label", "stems", "counts")
    return *model, fit_weights(found, toxic, clean, len(index))


def evidence_score(stems: Iterable[tuple[int, int]], weights: np.ndarray) -> float:
    """Score from 0 to 1 of a text with these stems, given in order with their counts."""
    value = weights[-1] + sum(weights[i] * math.log1p(n) for i, n in stems)
    return 1 / (1 + math.exp(-min(max(value, -500.0), 500.0)))


def toxicity_score(text: Column, model) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of no evidence."""
    costs, known, index, weights = model

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = stems_finder(costs, known, index)
        for texts in batches:
            yield pd.Series([evidence_score(sorted(stems.items()), weights) for stems in find(texts)], dtype="float64")

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, size=MODEL_STEMS) -> DataFrame:
    """``(doc_id, score)`` of every document, one row per input row; higher is more toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of some documents; rows with a null in
    either are passed over. Other columns of both tables are ignored. Each text is searched for
    the model's stems once; what is found there serves both to fit the weights and to score.
    """
    model, _, toxic, clean = learn_stems(documents, labels, size)
    *_, index = model
    if not index:
        return documents.select("doc_id", toxicity_score(F.col("text"), (*model, no_evidence(toxic, clean))).alias("score"))
    found = with_stems(documents.select("doc_id", "text"), *model)
    found = stored(found.select("doc_id", F.unhex(F.sha2("text", 256)).alias("checksum"), "stems", "counts"), "toxicity-stems")
    labelled = labelled_texts(found, labels, "toxic", ("checksum", "stems", "counts")).where("label IN (0, 1)")
    weights = fit_weights(labelled, toxic, clean, len(index))

    @pandas_udf("double")
    def score(stems: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([evidence_score(zip(*text), weights) for text in zip(stems, counts)], dtype="float64")

    return found.select("doc_id", score("stems", "counts").alias("score"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    All are kept if the labels do not tell toxic texts from others.
    """
    model = learn_toxicity(documents, labels, **options)
    _, _, index, _ = model
    if not index:
        return documents
    return documents.where(toxicity_score(F.col("text"), model) < threshold)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: one in five by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from four fifths of the labels."""
    labels = table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
