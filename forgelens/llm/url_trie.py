"""A trie of allow and block rules, keyed by reversed host labels followed by path segments.

Nodes are plain dictionaries, so any executor can unpickle them. A node's keys are ".label" for
a subdomain, "/segment" for a complete path segment, and "" for the entries that end at the node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# Sort key for matching rules: total length, host length, and whether it is a block rule.
Precedence = tuple[int, int, bool]
TrieEntry = tuple[Precedence, str]


def build_trie(rules: Iterable[tuple[str, str, bool]]) -> dict:
    """Build a trie from (host, path prefix, is_blocked) rules."""
    root: dict = {}
    for host, path, is_blocked in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in [*_host_keys(host), *(f"/{segment}" for segment in segments)]:
            node = node.setdefault(key, {})
        entry = ((len(host + path), len(host), is_blocked), host + path)
        entries = node.setdefault("", {})
        entries[last_segment] = max(entry, entries.get(last_segment, entry))
    return root


def longest_match(
    trie: dict, host: str, path: str
) -> tuple[str, bool] | tuple[None, None]:
    """Return the best matching rule and whether it blocks, or (None, None) if none matches."""
    best = max(_iter_matches(trie, host, path.split("/")), default=None)
    return (best[1], best[0][-1]) if best else (None, None)


def _host_keys(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))]


def _iter_matches(trie: dict, host: str, segments: list[str]) -> Iterator[TrieEntry]:
    host_node = trie
    for key in _host_keys(host):
        if (host_node := host_node.get(key)) is None:
            return
        node = host_node
        for segment in segments:
            yield from _match_segment_prefixes(segment, node.get("", {}))
            if (node := node.get(f"/{segment}")) is None:
                break


def _match_segment_prefixes(
    segment: str, entries: dict[str, TrieEntry]
) -> list[TrieEntry]:
    """Return the entries whose last path segment is a prefix of `segment`."""
    if len(entries) <= len(segment):
        return [
            entry for prefix, entry in entries.items() if segment.startswith(prefix)
        ]
    prefixes = (segment[:length] for length in range(len(segment) + 1))
    return [entries[prefix] for prefix in prefixes if prefix in entries]
