"""Allow or block web pages by longest-match URL rules.

The rules are compiled into an array-backed trie. Each task traverses it for a whole batch at once, level by level:
first each distinct host by its labels from right to left, then, from every host that has rules, the paths by segment.
"""

from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.words import name_pairs, concat_ranges

VERDICTS = ("allow", "block")

# The trie is broadcast, so its size is capped. At both limits it takes about 250 MB per worker.
MAX_TRIE_NODES = 4_000_000
MAX_RULE_BYTES = 2**26

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ROOT_NODE = 0
_NOT_FOUND = -1


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class Trie(NamedTuple):
    """Array-backed trie of URL rules.

    Each edge label (step) is a host label, a path segment with its trailing slash, or a *stub*: the partial segment
    after a rule's last slash, which is matched as a prefix.
    """

    # Indexed by node: its parent, its incoming edge label, the precedence of its rule, and whether it has stub edges.
    parents: np.ndarray
    steps: pa.Array
    precedences: np.ndarray
    has_stubs: np.ndarray
    # Edge index: sorted hashes of (parent, step), and the child node for each.
    keys: np.ndarray
    keyed_nodes: np.ndarray
    stub_lengths: Sequence[int]
    # Indexed by precedence, lowest first.
    texts: pa.Array
    blocks: pa.Array

    def longest_matches(
        self, hosts: pa.Array, paths: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        """Return the text and verdict of the longest matching rule for each URL, or nulls if none matches."""
        segments = pc.split_pattern(paths, "/")
        offsets = segments.offsets.to_numpy()
        best_precedence = np.full(len(hosts), _NOT_FOUND, np.int32)
        rows, nodes = self._host_nodes(hosts)
        cursors = offsets[rows]
        while len(rows):
            np.maximum.at(best_precedence, rows, self.precedences[nodes])
            current_segments = segments.values.take(cursors)
            for indices, stub_nodes in self._stubs(nodes, current_segments):
                np.maximum.at(
                    best_precedence, rows[indices], self.precedences[stub_nodes]
                )
            indices, nodes = self._children(
                nodes, pc.binary_join_element_wise(current_segments, "", "/")
            )
            rows = rows[indices]
            cursors = cursors[indices] + 1
            has_more = cursors < offsets[rows + 1]
            rows = rows[has_more]
            cursors = cursors[has_more]
            nodes = nodes[has_more]
        rule_indices = pa.array(best_precedence, mask=best_precedence == _NOT_FOUND)
        return self.texts.take(rule_indices), pc.if_else(
            self.blocks.take(rule_indices), "block", "allow"
        )

    def _host_nodes(self, hosts: pa.Array) -> np.ndarray:
        """Return a 2 x N array that pairs each URL's row index with the nodes of its host and parent domains."""
        hosts = hosts.dictionary_encode()
        labels = pc.split_pattern(hosts.dictionary, ".")
        offsets = labels.offsets.to_numpy()
        codes = hosts.indices.to_numpy()
        active = np.arange(len(labels))
        nodes = np.full(len(labels), _ROOT_NODE)
        matches = [np.zeros((2, 0), np.int64)]
        cursors = offsets[1:] - 1
        while len(active):
            indices, nodes = self._children(nodes, labels.values.take(cursors))
            active = active[indices]
            cursors = cursors[indices] - 1
            node_by_host = np.full(len(labels), _NOT_FOUND)
            node_by_host[active] = nodes
            (rows,) = (node_by_host[codes] != _NOT_FOUND).nonzero()
            matches.append(np.stack([rows, node_by_host[codes[rows]]]))
            has_more = cursors >= offsets[active]
            active = active[has_more]
            cursors = cursors[has_more]
            nodes = nodes[has_more]
        return np.hstack(matches)

    def _stubs(
        self, nodes: np.ndarray, segments: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per stub length, the indices whose segment starts with a stub of their node, and the stub nodes."""
        (eligible,) = self.has_stubs[nodes].nonzero()
        nodes = nodes[eligible]
        segments = segments.take(eligible)
        for length in self.stub_lengths if len(eligible) else ():
            indices, stub_nodes = self._children(
                nodes, pc.utf8_slice_codeunits(segments, 0, length)
            )
            yield eligible[indices], stub_nodes

    def _children(
        self, nodes: np.ndarray, steps: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices whose (node, step) edge exists, and the child nodes. Hash matches are verified exactly."""
        keys = _edge_keys(nodes, steps)
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        indices = np.repeat(np.arange(len(nodes)), ends - starts)
        children = self.keyed_nodes[concat_ranges(starts, ends - starts)]
        is_match = pc.equal(self.steps.take(children), steps.take(indices)).to_numpy(
            zero_copy_only=False
        )
        is_match &= self.parents[children] == nodes[indices]
        return indices[is_match], children[is_match]


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, its matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased, and the path
    continues to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. The longest matching
    rule wins; ties go to the longer host, then to a block rule. If no rule matches, ``rule`` is null and ``default``
    applies. Rows are evaluated independently, regardless of their ids, and without a shuffle.
    Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    # Broadcast a plain tuple so that executors without this package can deserialize the trie.
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(tuple(build_trie(rules)))

    def apply_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*broadcast_trie.value)
        for batch in batches:
            texts, verdicts = trie.longest_matches(
                *(batch[name].cast(pa.string()) for name in ("host", "path"))
            )
            yield batch.append_column("rule", texts).append_column(
                "verdict", verdicts.fill_null(default)
            )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(
            F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
        ).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    return parsed_urls.mapInArrow(
        apply_rules,
        "page_id long, host string, path string, rule string, verdict string",
    )


def build_trie(
    rules: Iterable[Rule],
    max_nodes: int = MAX_TRIE_NODES,
    max_bytes: int = MAX_RULE_BYTES,
) -> Trie:
    """Compile the rules into a trie. Raise ``ValueError`` if one is malformed or they are too large to broadcast."""
    edges = {(_NOT_FOUND, ""): _ROOT_NODE}
    rule_by_node = {}
    stubs = set()
    total_bytes = 0
    for verdict, host, path in rules:
        if (
            verdict not in VERDICTS
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a rule: {verdict} {host}{path}")
        host = host.encode().lower().decode()
        *segments, stub = path.split("/")
        node = _ROOT_NODE
        for step in (
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = edges.setdefault((node, step), len(edges))
        if stub:
            stubs.add((node, len(stub)))
            node = edges.setdefault((node, stub), len(edges))
        total_bytes += len((host + path).encode())
        if len(edges) > max_nodes or total_bytes > max_bytes:
            raise ValueError(
                f"The rules exceed {max_nodes} nodes or {max_bytes} bytes: too many to broadcast."
            )
        sort_key = len(host + path), len(host), host + path, verdict == "block"
        rule_by_node[node] = max(sort_key, rule_by_node.get(node, sort_key))

    parents = np.array([parent for parent, _ in edges], np.int32)
    steps = pa.array([step for _, step in edges])
    sorted_nodes = sorted(rule_by_node, key=rule_by_node.get)
    precedences = np.full(len(edges), _NOT_FOUND, np.int32)
    precedences[sorted_nodes] = np.arange(len(rule_by_node))
    keys = _edge_keys(parents, steps)
    return Trie(
        parents=parents,
        steps=steps,
        precedences=precedences,
        has_stubs=np.isin(np.arange(len(edges)), [node for node, _ in stubs]),
        keys=np.sort(keys),
        keyed_nodes=np.argsort(keys).astype(np.int32),
        stub_lengths=sorted({length for _, length in stubs}),
        texts=pa.array([rule_by_node[node][2] for node in sorted_nodes], pa.string()),
        blocks=pa.array([rule_by_node[node][3] for node in sorted_nodes], pa.bool_()),
    )


def _edge_keys(parents: np.ndarray, steps: pa.Array) -> np.ndarray:
    hashes = pd.util.hash_array(steps.to_numpy(zero_copy_only=False), categorize=False)
    return name_pairs(parents.astype(np.uint64), hashes)
