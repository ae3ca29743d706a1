"""The tree of shared beginnings in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The rows of ``prefix_trie`` for conversations given as their turns in order."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        words = len(WORD.findall(path[-1][1])) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[x] for x in children[path])
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        rows.add((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(children[path]),
                  leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows
