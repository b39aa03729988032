"""A trie of conversation beginnings: which turns are shared, and what sharing saves.

Every distinct beginning of a conversation is a node.  Conversations are sorted by their
turns and dealt into shards of neighbours.  A shard's tree is written as balanced
parentheses, one pair per node (Munro and Raman, "Succinct representation of balanced
parentheses and static trees", 2001):

* ``findclose``, over blocks that know their smallest excess, gives where a subtree ends;
* the number of ``()`` pairs in between counts its leaves;
* running sums over nodes and conversations give its savings and members.

The nodes on a shard's first and last conversation may go on in the next shard.  These
spines, a few rows per shard, are merged as one sorted stream.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import shuffle_width, stored

#: Turns in one shard, unless one conversation has more.
SHARD_TURNS = 1 << 18
#: Parentheses in one block of the excess tree.
EXCESS_BLOCK = 64

_STATS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")
#: ``shard`` and ``parent`` say where the parent is, if it lies on a spine.  ``turn``,
#: ``chars`` and ``ends`` belong to spine nodes, which are not finished yet.
_NODES = _STATS + ", shard long, parent long, number long, turn binary, chars long, ends binary"
_COLUMNS = [c.split()[0] for c in _NODES.split(", ")]


class Excess:
    """Balanced parentheses with the running excess of opened over closed ones."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = 1 << max(0, int(-(-len(opens) // EXCESS_BLOCK) - 1).bit_length())
        padded = np.zeros(blocks * EXCESS_BLOCK, np.int64)
        padded[:len(opens)] = self.excess
        self.cells = padded.reshape(blocks, EXCESS_BLOCK)
        self.least = [self.cells.min(1)]  # level by level: the minima of pairs of blocks
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))

    def findclose(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``at`` are closed."""
        want = self.excess[at] - 1
        block = at // EXCESS_BLOCK
        after = np.arange(EXCESS_BLOCK) > (at % EXCESS_BLOCK)[:, None]
        inside = after & (self.cells[block] <= want[:, None])
        out = block * EXCESS_BLOCK + inside.argmax(1)
        far = np.flatnonzero(~inside.any(1))
        node, goal, level = block[far], want[far], np.zeros(len(far), int)
        climbing = np.ones(len(far), bool)
        for up in range(len(self.least) - 1):  # up to the first right neighbour low enough
            right = climbing & (node % 2 == 0)
            low = np.zeros(len(far), bool)
            low[right] = self.least[up][node[right] + 1] <= goal[right]
            node[low] += 1
            level[low], climbing[low] = up, False
            node[climbing] //= 2
        for down in range(len(self.least) - 1, 0, -1):  # and down to its first low block
            here = level == down
            node[here] *= 2
            node[here] += self.least[down - 1][node[here]] > goal[here]
            level[here] -= 1
        out[far] = node * EXCESS_BLOCK + (self.cells[node] <= goal[:, None]).argmax(1)
        return out


def _digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(shard: int, convs: np.ndarray, sizes: np.ndarray, turns: np.ndarray,
                chars: np.ndarray) -> dict:
    """Columns ``_NODES`` of one shard of sorted conversations.

    ``sizes`` are their numbers of turns, ``turns`` and ``chars`` the turns' digests and
    lengths, one conversation after another.
    """
    n, begin = len(convs), np.cumsum(sizes) - sizes
    conv = np.repeat(np.arange(n), sizes)
    depth = np.arange(len(turns)) - begin[conv]
    known = (conv > 0) & (depth < sizes[conv - 1])
    known[known] = turns[np.flatnonzero(known)] == turns[(begin[conv - 1] + depth)[known]]
    shared = sizes.copy()  # turns that a conversation has in common with the one before
    unlike = np.flatnonzero(~known)
    np.minimum.at(shared, conv[unlike], depth[unlike])

    fresh = depth >= shared[conv]
    first = np.concatenate(([0], conv[fresh]))  # the root comes first
    level = np.concatenate(([0], depth[fresh] + 1))
    size = np.concatenate(([0], chars[fresh]))
    closed = np.concatenate(([0], sizes[:-1] - shared[1:]))
    opened = sizes - shared
    opened[0] += 1
    steps = np.append(np.column_stack((closed, opened)).ravel(), sizes[-1] + 1)
    opens = np.repeat(np.arange(len(steps)) % 2 == 1, steps)
    at, tree = np.flatnonzero(opens), Excess(opens)
    close = tree.findclose(at)

    written = np.cumsum(closed + opened)  # parentheses up to each conversation's own turns
    end = np.searchsorted(written, close, "right")
    members = end - first
    pairs = np.concatenate(([0], np.cumsum(opens[:-1] & ~opens[1:])))
    own = np.concatenate(([0], np.cumsum((members - 1) * size)))
    last = np.arange(len(at)) + (close - at + 1) // 2  # the node after the subtree
    order = np.lexsort((np.arange(len(at)), level))
    key = level[order] * len(at) + order
    parent = order[np.searchsorted(key, (level - 1) * len(at) + np.arange(len(at))) - 1]
    parent[0] = -1
    bounds = np.column_stack((first, end)).ravel()
    least = np.minimum.reduceat(np.append(convs, convs[-1]), bounds)[::2]

    # Members that end at a node stand together, right where it was opened.
    changes = np.flatnonzero(np.concatenate(([True], opened[1:] + closed[1:] > 0)))
    stops = np.append(changes[1:], n)
    stop_of = dict(zip((np.cumsum(opened)[changes] - 1).tolist(), zip(changes.tolist(), stops)))
    spine = (first == 0) | (close >= written[-1])
    leaf = close == at + 1
    out = {c: [None] * len(at) for c in _COLUMNS}
    nothing = _digest(convs[:0])
    ends = [stop_of.get(i) for i in range(len(at))]
    out["ends_sha256"] = [None if s else _digest(np.sort(convs[e[0]:e[1]])) if e else nothing
                          for e, s in zip(ends, spine)]
    # A spine node counts the finished nodes below it; the merge adds the spine nodes.
    inner = np.concatenate(([0], np.cumsum(np.where(spine, 0, (members - 1) * size))))
    tips = np.concatenate(([0], np.cumsum(leaf & ~spine)))
    index = np.arange(len(at))
    saved = np.where(spine, inner[last] - inner[index], own[last] - own[index])
    leaves = np.where(spine, tips[last] - tips[index], pairs[close] - pairs[at])
    children = np.bincount(parent[1:][~spine[1:]], minlength=len(at))
    loose = (parent >= 0) & spine[parent]
    out.update(conv_id=least, depth=level, n_convs=members, n_children=children, n_leaves=leaves,
               saved_tokens=saved, shard=np.full(len(at), shard))
    out["parent_conv_id"] = [None if s or p < 0 else x for s, p, x in
                             zip(loose, parent.tolist(), least[parent].tolist())]
    out["parent"] = [p if s else None for s, p in zip(loose, parent.tolist())]
    digests = np.concatenate((turns[:1], turns[fresh]))
    for i in np.flatnonzero(spine):
        text = ",".join(map(str, np.sort(convs[ends[i][0]:ends[i][1]]).tolist())) if ends[i] else ""
        out["number"][i], out["chars"][i] = i, int(size[i])
        out["turn"][i], out["ends"][i] = digests[i].tobytes() if i else b"", text.encode()
    return out


def _shards(shard_turns: int):
    """Arrow step over sorted conversations: the nodes of one shard after another."""
    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        shard, held, turns = TaskContext.get().partitionId() << 32, [], 0

        def nodes():
            part = pa.Table.from_batches(held).combine_chunks()
            path, chars = part["path"].combine_chunks(), part["chars"].combine_chunks()
            raw = np.frombuffer(b"".join(path.flatten().to_pylist()), "V16")
            return pa.RecordBatch.from_pydict(
                shard_nodes(shard, part["conv_id"].to_numpy(),
                            path.value_lengths().to_numpy().astype(np.int64), raw,
                            chars.flatten().to_numpy().astype(np.int64)), _arrow_schema())

        for batch in batches:
            sizes = np.cumsum(batch.column(1).value_lengths().to_numpy() + 1)
            first = 0
            while first < batch.num_rows:
                done = sizes[first - 1] if first else 0
                end = 1 + int(np.searchsorted(sizes, done + shard_turns - turns))
                held.append(batch.slice(first, end - first))
                end = min(end, batch.num_rows)
                turns, first = turns + int(sizes[end - 1] - done), end
                if turns >= shard_turns:
                    yield nodes()
                    shard, held, turns = shard + 1, [], 0
        if held:
            yield nodes()

    return run


def _arrow_schema():
    import pyarrow as pa

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _NODES.split(", ")])


class _Open:
    """A spine node that later shards may still add to."""

    def __init__(self, row: dict):
        self.places, self.turn, self.chars = [], row["turn"], row["chars"]
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.spine_leaves, self.spine_saved = 0, 0  # of this and deeper spine nodes
        self.ends, self.any_ends = sha256(), False

    def add(self, row: dict) -> None:
        self.places.append((row["shard"], row["number"]))
        self.least = row["conv_id"] if self.least is None else min(self.least, row["conv_id"])
        self.members += row["n_convs"]
        self.children += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        if row["ends"]:
            self.ends.update(b"," * self.any_ends + row["ends"])
            self.any_ends = True


def _merge_spines(batches):
    """Arrow step over all spine nodes in order: their nodes, and where each one stood."""
    import pyarrow as pa

    path: list[_Open] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node, level = path.pop(), len(path)
            node.spine_saved += (node.members - 1) * node.chars
            node.spine_leaves += not node.children
            above = path[-1] if path else None
            if above:
                above.children += 1
                above.spine_leaves += node.spine_leaves
                above.spine_saved += node.spine_saved
            shard, parent = above.places[0] if above else (None, None)
            row = dict(zip(_COLUMNS, (
                node.least, level, None, node.members, node.children,
                node.leaves + node.spine_leaves, node.saved + node.spine_saved,
                node.ends.hexdigest(), shard, parent)))
            done.append(row)
            done.extend({"conv_id": node.least, "shard": s, "number": k} for s, k in node.places)

    def finished():
        rows = [{c: row.get(c) for c in _COLUMNS} for row in done]
        done.clear()
        return pa.RecordBatch.from_pylist(rows, _arrow_schema())

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) <= depth or path[depth].turn != row["turn"]:
                close(depth)
                path.append(_Open(row))
            path[depth].add(row)
        yield finished()
    close(0)
    yield finished()


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations(conv_id, turns array<struct<role, text>>)`` has one row per conversation;
    null roles and texts count as empty, null turns as none.  A node's ``conv_id`` is the
    smallest one of the ``n_convs`` conversations that begin with its ``depth`` turns.
    ``n_children`` and ``n_leaves`` count nodes below it, ``saved_tokens`` the code points
    that its subtree stores once instead of once per conversation.  ``ends_sha256`` is a
    digest of the ids, in order and joined by commas, of the conversations that end here.
    Turns are told apart by 128-bit digests.  No conversations give no nodes.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(
            F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary")))
            ).alias("path"),
        F.transform(turns, lambda t: F.length(text(t))).alias("chars"))
    order = ["path", "conv_id"]
    dealt = rows.repartitionByRange(shuffle_width(rows.sparkSession), *order)
    nodes = stored(dealt.sortWithinPartitions(*order).mapInArrow(_shards(shard_turns), _NODES),
                   "trie-shards")
    spines = nodes.filter("number IS NOT NULL").repartition(1)
    merged = stored(spines.sortWithinPartitions("shard", "number").mapInArrow(
        _merge_spines, _NODES), "trie-spines")

    places = merged.filter("number IS NOT NULL").select(
        "shard", F.col("number").alias("parent"), F.col("conv_id").alias("upper"))
    whole = nodes.filter("number IS NULL").union(merged.filter("number IS NULL"))
    stats = [c.split()[0] for c in _STATS.split(", ")]
    return whole.join(places, ["shard", "parent"], "left").select(*[
        F.coalesce(c, "upper").alias(c) if c == "parent_conv_id" else c for c in stats])


def conversations_of(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from one row per turn, ordered by turn, rows without one first
    and ties by role and text."""
    full = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.select("conv_id", F.struct("turn", full("role"), full("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return grouped.select("conv_id", F.transform(
        "rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))
