"""Wrapper induction: union-free regular expressions that match all pages of a host (Crescenzi et al., 2001).

A wrapper is initialised from one page and aligned with each subsequent page, level by level. Every
mismatch generalises it:

* differing texts become a *slot*;
* a token present on only one side becomes *optional*;
* a recurring token ends a *repeated group* that starts at its first occurrence.

Two wrappers can be aligned the same way, so a host's pages can be aggregated in parallel tasks and then merged.

Every large host has outlier pages, so a text is *constant* if it fills its slot on most pages, not necessarily all.
"""

import json
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, groupby

from starcast.llm.markup import Part

# A slot with this many distinct values holds different articles rather than near-duplicates of one.
ENOUGH_VARIANTS = 5
# Serialisation prunes texts found on fewer than 1 / PAGES_PER_TEXT of a slot's pages. Pruned counts cannot sum to a
# majority, and each pruning pass undercounts a majority text by less than that fraction.
PAGES_PER_TEXT = 32


@dataclass(eq=False)
class Wrapper:
    """A node of the expression tree: one token and its sequence of children.

    ``instances`` counts the token's occurrences, and ``holders`` the parent occurrences that contain it.
    ``grouped`` marks it as part of the same repeated group as the previous token. A text token also tracks
    the number of ``pages`` it appears on and its non-link character count. ``texts`` maps each text checksum
    to its page and character counts, and ``variants`` is a sample of the checksums of its longest texts.
    """

    token: str = "body"
    instances: int = 0
    holders: int = 0
    grouped: bool = False
    pages: int = 0
    plain_chars: int = 0
    texts: dict[str, list[int]] = field(default_factory=dict)
    variants: list[str] = field(default_factory=list)
    children: list["Wrapper"] = field(default_factory=list)

    @classmethod
    def of(cls, pages: Iterable[Part]) -> "Wrapper":
        """Build a wrapper that matches the given pages."""
        wrapper = cls()
        for page in pages:
            wrapper.add_page(page)
        return wrapper

    @classmethod
    def from_json(cls, json_str: str) -> "Wrapper":
        """Deserialise a wrapper from the output of ``to_json``."""
        nodes, parents = [], []
        for *values, n_children in json.loads(json_str):
            nodes.append(cls(*values))
            parents += [nodes[-1]] * n_children
        for parent, child in zip(parents, nodes[1:]):
            parent.children.append(child)
        return nodes[0]

    def to_json(self, finished: bool = False) -> str:
        """Serialise the nodes breadth-first. Set ``finished`` to keep only constant texts once all pages are added."""
        rows = []
        for node in self.nodes():
            candidates = node.constants if finished else node.texts
            texts = {
                key: stats
                for key, stats in candidates.items()
                if stats[0] * PAGES_PER_TEXT >= node.pages
            }
            counts = (
                node.instances,
                node.holders,
                node.grouped,
                node.pages,
                node.plain_chars,
            )
            rows.append([node.token, *counts, texts, node.variants, len(node.children)])
        return json.dumps(rows, separators=(",", ":"), sort_keys=True)

    @property
    def repeats(self) -> bool:
        """Whether the token has occurred more than once within a single parent."""
        return self.instances > self.holders

    @cached_property
    def constants(self) -> dict[str, list[int]]:
        """Texts found on multiple pages and on most of the slot's pages. Cached, so read only after adding all pages."""
        return {
            key: stats
            for key, stats in self.texts.items()
            if 2 * stats[0] > self.pages + 1
        }

    @cached_property
    def changing_chars(self) -> int:
        """The slot's character count, excluding links and constant texts."""
        return self.plain_chars - sum(chars for _, chars in self.constants.values())

    def nodes(self) -> list["Wrapper"]:
        """Return all nodes in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def size(self) -> int:
        """Return the number of tokens in the expression."""
        return len(self.nodes())

    def pattern(self) -> str:
        """Format the child sequence as a readable pattern, such as ``h1{#text} (p{#text} ul{li{#text}+}?)+``."""
        patterns = {}
        for node in reversed(self.nodes()):
            indexed_children = zip(
                accumulate(not child.grouped for child in node.children), node.children
            )
            groups = (
                [child for _, child in group]
                for _, group in groupby(indexed_children, lambda pair: pair[0])
            )
            patterns[node] = " ".join(node._show(group, patterns) for group in groups)
        return patterns[self]

    def add_page(self, page: Part) -> None:
        """Generalise the wrapper to also match the given page."""
        chars_by_slot: dict[Wrapper, dict[str, int]] = {}
        self.holders += 1
        queue = [(self, page)]
        for node, part in queue:
            node.instances += 1
            if part.tag:
                aligned = node._align([child.token for child in part.children])
                for child_node in set(aligned):
                    child_node.holders += 1
                queue += zip(aligned, part.children)
            else:
                char_counts, key = chars_by_slot.setdefault(node, {}), text_key(
                    part.text
                )
                char_counts[key] = char_counts.get(key, 0) + part.plain
        for slot, char_counts in chars_by_slot.items():
            texts = {key: (1, count) for key, count in char_counts.items()}
            slot._note(
                1,
                sum(char_counts.values()),
                texts,
                [max(char_counts, key=char_counts.get)],
            )

    def merge(self, other: "Wrapper") -> None:
        """Merge another wrapper into this one, so that it matches the pages of both."""
        queue = [(self, other)]
        for target, source in queue:
            target.instances += source.instances
            target.holders += source.holders
            target._note(
                source.pages, source.plain_chars, source.texts, source.variants
            )
            aligned = target._align([child.token for child in source.children])
            for index, child in enumerate(source.children):
                if child.grouped:
                    target._group(
                        *sorted(
                            target.children.index(node)
                            for node in aligned[index - 1 : index + 1]
                        )
                    )
            queue += zip(aligned, source.children)

    def _align(self, tokens: list[str]) -> list["Wrapper"]:
        """Align the children with a token sequence, generalising on mismatches. Return the node for each token."""
        expected = [child.token for child in self.children]
        aligned, cursor = [], -1
        for token in tokens:
            if token in expected:
                index = expected.index(token)
                self._group(index, cursor)
            else:
                index = cursor + 1
                within_group = index < len(expected) and self.children[index].grouped
                self.children.insert(index, Wrapper(token, grouped=within_group))
                expected.insert(index, token)
            aligned.append(self.children[index])
            cursor = index
        return aligned

    def _group(self, first: int, last: int) -> None:
        for node in self.children[first + 1 : last + 1]:
            node.grouped = True

    def _note(
        self,
        pages: int,
        plain_chars: int,
        texts: dict[str, Sequence[int]],
        variants: list[str],
    ) -> None:
        for key, (page_count, char_count) in texts.items():
            stats = self.texts.setdefault(key, [0, 0])
            stats[0] += page_count
            stats[1] += char_count
        self.variants = sorted({*self.variants, *variants})[:ENOUGH_VARIANTS]
        self.pages += pages
        self.plain_chars += plain_chars

    def _show(self, group: list["Wrapper"], patterns: dict["Wrapper", str]) -> str:
        items = []
        for node in group:
            optional = node.holders < self.instances
            repeated = node.repeats
            quantifier = (
                "*"
                if optional and repeated
                else "?" if optional else "+" if repeated else ""
            )
            items.append(
                f"{node.token}{{{patterns[node]}}}{quantifier}"
                if node.children
                else node.token + quantifier
            )
        return (
            items[0]
            if len(group) == 1
            else f"({' '.join(item.rstrip('*?+') + '?' for item in items)})+"
        )


def text_key(text: str) -> str:
    """Return the hex CRC32 checksum that identifies a text within a wrapper."""
    return f"{zlib.crc32(text.encode()):x}"
