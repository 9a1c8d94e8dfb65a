"""Suffix trees that tell how far two places of a sequence agree, in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of a sequence of numbers from 0 to ``symbols - 1``.

    Its last number occurs nowhere else. It is built by Ukkonen's algorithm, in time that
    grows with the length. A tour of the nodes, children in the order of their symbols, then
    gives the order of the suffixes and a table of least depths, in which the lowest common
    ancestor of two leaves is looked up.
    """

    def __init__(self, sequence: list[int], symbols: int):
        edges, depth, leaves = _ukkonen(sequence, symbols)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        parents = keys[order] // symbols
        tour = _tour(parents, children, len(depth))
        place = np.empty(len(depth), dtype=np.int64)
        place[tour] = np.arange(len(tour))
        above = np.zeros(len(depth), dtype=np.int32)
        above[place[children]] = np.array(depth, dtype=np.int32)[parents]
        self.leaf = place[np.array(leaves)]  # place of every suffix in the tour
        self.least = [above]
        while 2 << len(self.least) - 1 <= len(above):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``a`` and ``b`` have in common, where a != b."""
        x, y = self.leaf[a], self.leaf[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return found


def _ukkonen(text: list[int], symbols: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges (parent * symbols + first symbol, to the child), depths of inner nodes, leaves."""
    open_end = len(text)
    start, end, link, depth = [0], [0], [0], [0]
    edges: dict[int, int] = {}
    leaves: list[int] = []
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        inner = 0  # made in this step, still without a link
        while waiting:
            if length == 0:
                edge = i
            key = node * symbols + text[edge]
            child = edges.get(key)
            if child is None:
                leaves.append(len(start))
                edges[key] = len(start)
                start.append(i)
                end.append(open_end)
                link.append(0)
                depth.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                size = end[child] - start[child]
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                middle = start[child] + length
                if text[middle] == symbol:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                fork = len(start)
                edges[key] = fork
                start += (start[child], i)
                end += (middle, open_end)
                link += (0, 0)
                depth += (waiting - 1, 0)
                start[child] = middle
                edges[fork * symbols + text[middle]] = child
                edges[fork * symbols + symbol] = fork + 1
                leaves.append(fork + 1)
                if inner:
                    link[inner] = fork
                inner = fork
            waiting -= 1
            if node == 0 and length:
                length -= 1
                edge = i - waiting + 1
            else:
                node = link[node]
    return edges, depth, leaves


def _tour(parents: np.ndarray, children: np.ndarray, nodes: int) -> list[int]:
    """All nodes, each before its children and these in their given order."""
    ends = np.searchsorted(parents, np.arange(nodes), "right").tolist()
    backwards, last = children[::-1].tolist(), len(children)
    begins = [0, *ends[:-1]]
    tour, todo = [], [0]
    while todo:
        node = todo.pop()
        tour.append(node)
        if begins[node] < ends[node]:
            todo += backwards[last - ends[node] : last - begins[node]]
    return tour
