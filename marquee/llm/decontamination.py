"""Benchmark passages found in documents, also when they were edited.

The first WIDTH bytes from every word of a document and of an item are keys, so a passage of n words gives n
chances to meet. How many meetings at one place an edited passage has is a matter of chance; an item asks for
as many as RECALL of its copies have when they are edited as much as allowed. Items with too few words for that
are cut into more pieces than there may be edits, so that one piece is whole in every copy. Places where parts
of the item already need too many edits are left out, and the edit distance between the item and the text
around the others decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import IS_SPACE, mix, slices, text_bytes
from marquee.tables import read_table

#: Bytes in the key of a word.
WIDTH = 7
#: Share of the copies with the most edits allowed, at random places, that reach the comparison.
RECALL = 0.9
MAX_ITEMS = 100_000
#: Items that are looked for at once, to bound the meetings in memory.
GROUP = 500
MAX_EDIT_PERCENT = 20


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with A-Z lower-cased and white space as spaces, and the start of each text."""
    data, offsets = text_bytes(texts)
    table = np.where(IS_SPACE, 32, np.arange(256)).astype(np.uint8)
    table[65:91] += 32
    return table[data], offsets


def piece_keys(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start, a hash of the `width` bytes from there."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    keys = np.zeros(len(starts), np.uint64)
    for step in range(width):
        keys = keys * np.uint64(257) + padded[starts + step]
    return mix(keys)


def meetings_needed(words: int, percent: int) -> int:
    """Most meetings that RECALL of the copies of an item with so many keys have; 0 if fewer have any.

    A key lasts if its bytes and the space before them are unedited.
    """
    lasts = min((1 - percent / 100) ** (WIDTH + 1), 0.99)
    needed, fewer, exactly = 0, 0.0, (1 - lasts) ** words
    while needed < words and fewer + exactly <= 1 - RECALL:
        fewer += exactly
        needed += 1
        exactly *= (words - needed + 1) / needed * lasts / (1 - lasts)
    return needed


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    solid = data != 32
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(solid & ~before)


def _least_edits(item: bytes, text: bytes, anchored: bool) -> tuple[int, int]:
    """Fewest edits between `item` and a part of `text`, and the first end of such a part.

    The part starts anywhere, or with `text` if anchored. The columns of the distance table are kept as
    bits, one for each letter of the item, that tell where the next entry is larger or smaller by one.
    """
    masks: dict[int, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for place, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | full & ~(level | up), up & level
        if rises & top:
            edits += 1
        elif falls & top:
            edits -= 1
        rises, falls = rises << 1 | anchored, falls << 1
        up, down = (falls | ~(equal | down | rises)) & full, rises & (equal | down) & full
        if edits < best:
            best, end = edits, place
    return best, end


def edit_distance(item: bytes, text: bytes, most: int | None = None) -> tuple[int, int, int]:
    """Fewest edits that turn `item` into some part of `text`, and where that part starts and ends.

    Beyond `most` edits the place is not worked out.
    """
    edits, end = _least_edits(item, text, anchored=False)
    if most is not None and edits > most:
        return edits, 0, 0
    return edits, end - _least_edits(item[::-1], text[:end][::-1], anchored=True)[1], end


class Places:
    """Places in the items by their keys."""

    def __init__(self, keys: np.ndarray, owner: np.ndarray, shift: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.shift = keys[order], owner[order], shift[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def meetings(self, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all pairs of equal keys, the item, where it would begin and where the text has the key."""
        maybe = np.flatnonzero(self.likely[(keys >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.keys, keys[maybe], side=s) for s in ("left", "right"))
        n = high - low
        ours = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        places = starts[np.repeat(maybe, n)]
        return self.owner[ours], places - self.shift[ours], places


class Items:
    """Benchmark items with the keys of their words or, if these are too few, of their pieces."""

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        data, offsets = _folded(pa.array(texts, pa.string()))
        sizes = np.diff(offsets)
        self.ids, self.sizes = ids, sizes
        self.texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.most = sizes * percent // 100
        starts = word_starts(data, offsets)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + WIDTH <= offsets[owner + 1]
        # The first word of an item may follow other letters in a text, so it is not counted on.
        counts = np.bincount(owner[inside & (starts > offsets[owner])], minlength=len(ids))
        needed = {n: meetings_needed(n, percent) for n in set(counts.tolist())}
        self.needed = np.array([needed[n] for n in counts.tolist()], np.int64)
        used = inside & (self.needed[owner] > 0)
        self.words = Places(piece_keys(data, starts[used], WIDTH), owner[used], (starts - offsets[owner])[used])
        self.pieces: dict[int, Places] = {}
        short = np.flatnonzero(self.needed == 0)
        self.needed[short] = 1
        widths = np.maximum(sizes // (self.most + 1), 1)
        for width in set(widths[short].tolist()):
            cut = short[widths[short] == width]
            owner = np.repeat(cut, self.most[cut] + 1)
            shift = np.concatenate([np.arange(n + 1) * width for n in self.most[cut].tolist()])
            self.pieces[width] = Places(piece_keys(data, offsets[owner] + shift, width), owner, shift)
        # For each part of up to 64 bytes, where in it each letter stands. Letters with the same low bits count as equal.
        self.parts = -(-sizes // 64)
        self.first_part = np.cumsum(self.parts) - self.parts
        self.masks = np.zeros((self.parts.sum(), 32), np.uint64)
        owner = np.repeat(np.arange(len(ids)), sizes)
        shift = np.arange(len(data)) - offsets[owner]
        np.bitwise_or.at(self.masks, (self.first_part[owner] + shift // 64, data & 31), np.uint64(1) << (shift % 64).astype(np.uint64))

    def within_reach(self, data: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Indices of the places where the parts of the item, each at its best place nearby, need few enough edits."""
        left, kept = self.most[item], np.arange(len(item))
        done = []
        for part in range(int(self.parts.max(initial=0))):
            over = self.parts[item[kept]] <= part
            done.append(kept[over])
            kept = kept[~over]
            if not len(kept):
                break
            ours, most = item[kept], self.most[item[kept]]
            size = np.minimum(self.sizes[ours] - 64 * part, 64)
            steps = int((size + 2 * most).max())
            left[kept] -= self._part_edits(data, self.first_part[ours] + part, size, begin[kept] + 64 * part - most, steps)
            kept = kept[left[kept] >= 0]
        return np.sort(np.concatenate([*done, kept]))

    def _part_edits(self, data: np.ndarray, part: np.ndarray, size: np.ndarray, start: np.ndarray, steps: int) -> np.ndarray:
        """The edits that `_least_edits` tells, for many parts at once, each in `steps` bytes of the data from its start."""
        one = np.uint64(1)
        top = (size - 1).astype(np.uint64)
        up, down = np.full(len(part), ~np.uint64(0)), np.zeros(len(part), np.uint64)
        edits, masks, row = size.copy(), self.masks.ravel(), part * 32
        best, letters = edits.copy(), data & 31
        for step in range(steps):
            equal = masks[row + letters.take(start + step, mode="clip")]
            level = (((equal & up) + up) ^ up) | equal | down
            rises, falls = down | ~(level | up), up & level
            edits += ((rises >> top) & one).astype(np.int64) - ((falls >> top) & one).astype(np.int64)
            rises, falls = rises << one, falls << one
            up, down = falls | ~(equal | down | rises), rises & (equal | down)
            np.minimum(best, edits, out=best)
        return best

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, begin) of the places with enough meetings, one for all that are close together."""
        starts = word_starts(data, offsets)
        met = [self.words.meetings(piece_keys(data, starts, WIDTH), starts)]
        everywhere = np.arange(len(data) if self.pieces else 0)
        met += [places.meetings(piece_keys(data, everywhere, width), everywhere) for width, places in self.pieces.items()]
        item, begin, place = (np.concatenate(x) for x in zip(*met, strict=True))
        longest = max(map(len, self.texts))
        order = np.argsort(item * (len(data) + longest) + begin + longest)
        item, begin, place = item[order], begin[order], place[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        enough = last < len(item)
        last[~enough] = 0
        enough &= (item[last] == item) & (begin[last] - begin <= 2 * self.most[item])
        item, begin, place = item[enough], begin[enough], place[enough]
        near = self.within_reach(data, item, begin)
        item, begin, place = item[near], begin[near], place[near]
        row, near = np.searchsorted(offsets, place, side="right") - 1, begin // (self.most[item] + 1)
        new = np.ones(len(item), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(row) != 0) | (np.diff(near) != 0)
        return row[new], item[new], begin[new]


def find_items(part: pa.RecordBatch, items: Items) -> list[tuple]:
    """(row, item id, edits, first byte, end byte) of the best place of each item in each text."""
    data, offsets = _folded(part["text"])
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, item, begin in zip(*(x.tolist() for x in items.candidates(data, offsets)), strict=True):
        wanted, most = items.texts[item], int(items.most[item])
        first = max(int(offsets[row]), begin - 2 * most)
        window = data[first:min(int(offsets[row + 1]), begin + len(wanted) + 2 * most)].tobytes()
        at = window.find(wanted)
        edits, a, b = (0, at, at + len(wanted)) if at >= 0 else edit_distance(wanted, window, most)
        place = (edits, first + a - int(offsets[row]), first + b - int(offsets[row]))
        if edits <= most and place < found.get((row, item), (most + 1,)):
            found[row, item] = place
    return [(row, items.ids[item], *place) for (row, item), place in found.items()]


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """Benchmark items that documents hold: (doc_id, item_id, edits, start, end), the best place of each.

    An item is held if at most `percent` % of its bytes must be edited to turn it into a part of the text;
    case and kind of white space do not matter. Of copies with that many edits at random places, at least about
    RECALL are found, and more of those with fewer. `start` and `end` count UTF-8 bytes. Items without words
    and null texts match nothing. Equal rows of `docs` are reported each. The benchmark goes to every task,
    so more than MAX_ITEMS items are refused; split such a benchmark.
    """
    listed = benchmark.where("text is not null").select("item_id", "text").limit(MAX_ITEMS + 1).toArrow()
    if listed.num_rows > MAX_ITEMS:
        raise ValueError(f"the benchmark has more than {MAX_ITEMS} items")
    kept = [(i, t) for i, t in zip(listed["item_id"].to_pylist(), listed["text"].to_pylist(), strict=True) if t.strip()]
    groups = [kept[i:i + GROUP] for i in range(0, len(kept), GROUP)]
    shared = docs.sparkSession.sparkContext.broadcast([Items([i for i, _ in g], [t for _, t in g], percent) for g in groups])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [x for items in shared.value for x in find_items(part, items)]
                rows, ids, edits, starts, ends = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(rows, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in (ids, edits, starts, ends))], ["doc_id", "item_id", "edits", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(spans, f"doc_id {kind}, item_id long, edits long, start long, end long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """The documents that hold no benchmark item; rows without a doc_id stay."""
    held = contaminated_spans(docs, benchmark, percent).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its edits and place."""
    return contaminated_spans(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
