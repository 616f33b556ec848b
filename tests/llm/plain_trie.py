"""Pure Python reference implementation of the conversation trie, keyed on full turn text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def ordered_turns(rows):
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def apply_splices(conversations, splices):
    """Apply ``(conv_id, base_id, prefix_len)`` splices, replacing each prefix with the base's."""
    return conversations | {
        conv_id: conversations.get(base_id, [])[:prefix_len]
        + conversations[conv_id][prefix_len:]
        for conv_id, base_id, prefix_len in splices
    }


def trie_rows(conversations):
    """Return one row per trie node, sorted by minimum conversation ID and depth."""
    nodes = [
        {"parent": None, "depth": 0, "words": 0, "members": [], "ends": [], "below": {}}
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            if turn not in node["below"]:
                word_count = len(re.findall(r"[^\x20\x09-\x0D]+", turn[1]))
                new_node = {"parent": node, "depth": depth, "words": word_count}
                node["below"][turn] = new_node | {
                    "members": [],
                    "ends": [],
                    "below": {},
                }
                nodes.append(node["below"][turn])
            node = node["below"][turn]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    rows = []
    for node in reversed(nodes if conversations else []):
        children, conv_count = node["below"].values(), len(node["members"])
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (conv_count - 1) * node["words"] + sum(
            child["saved"] for child in children
        )
        parent_id = node["parent"] and node["parent"]["members"][0]
        terminal_ids_digest = hashlib.sha256(
            ",".join(map(str, node["ends"])).encode()
        ).hexdigest()
        stats = (
            conv_count,
            len(children),
            node["leaves"],
            node["saved"],
            terminal_ids_digest,
        )
        rows.append((node["members"][0], node["depth"], parent_id, *stats))
    return sorted(rows)
