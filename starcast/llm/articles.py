"""Article extraction from a page, using the wrapper induced for its host.

The wrapper identifies template text, repeated elements such as reader comments, and the element with the
most variable prose across the host. Tags and names that clearly indicate boilerplate are also used, so
extraction still works for a host with a single page. For an ambiguous name that could be a section's
topic, like "market-share", the wrapper decides.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from starcast.llm.markup import (
    HEADING_TAGS,
    NON_CONTENT_WORDS,
    PROSE_TAGS,
    Part,
    tokenize_names,
    tag_bits,
)
from starcast.llm.wrappers import ENOUGH_VARIANTS, Wrapper, text_key

BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = NON_CONTENT_WORDS | frozenset("""
    alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies reply
    share sharing sidebar social subscribe toolbar topbar widget
    """.split())
# Boilerplate words that are also common article topics.
AMBIGUOUS_WORDS = frozenset(
    "alert banner complementary cookies foot login menu navigation notice related reply share sharing social".split()
)
# Words that describe a container's position or what it lists, and so don't indicate a topic.
LAYOUT_WORDS = frozenset("""
    area article articles bar block bottom box buttons container content entry inline inner left links list main outer
    page panel post posts primary reader right secondary section signup site slot stories this top user wrap wrapper
    """.split())
# Comment section headings in English, German, French and Spanish. They may appear with a comment count.
COMMENT_HEADINGS = (
    "comment",
    "comments",
    "reader comments",
    "replies",
    "kommentare",
    "commentaires",
    "comentarios",
)
# Text counts as template once it appears with this many distinct articles. Near-duplicate articles share
# paragraphs, so body paragraphs require ENOUGH_VARIANTS instead.
MIN_VARIANTS = 2
# Score multipliers: a bonus for prose next to the headline, a discount in records or under an ambiguous name.
HEADLINE_BONUS = 3
DISCOUNT = 0.5

_LABEL_TAGS = HEADING_TAGS | {"summary"}
_LISTING_TAGS = frozenset(("dl", "ol", "table", "ul"))
_HEADLINE, _ARTICLE, _MAIN, _FORM = map(tag_bits, ("h1", "article", "main", "form"))
_SECTION_MARKS = tag_bits("h1", "h2", "h3", "pre", "table", "figure")


class _Match:
    """A page part paired with its matching wrapper node. It spans the text blocks from ``first`` to ``stop``.

    ``article``, ``main``, ``header``, ``listing`` and ``doubtful`` (ambiguously named) are the nearest ancestors of
    each kind, including the part itself. ``container`` is the nearest layout element that holds its prose.
    """

    article = main = header = listing = doubtful = container = None
    in_record = is_record = False

    def __init__(self, part: Part, node: Wrapper, parent: "_Match | None", first: int):
        self.part = part
        self.node = node
        self.parent = parent
        self.children = []
        self.first = first
        self.stop = first + (not part.tag)
        if parent:
            parent.children.append(self)
            self.article = parent.article
            self.main = parent.main
            self.header = parent.header
            self.listing = parent.listing
            self.doubtful = parent.doubtful
            self.container = parent.container
            self.in_record = parent.in_record
        if not part.tag:
            return
        if node.repeats and _looks_like_record(part):
            self.in_record = self.is_record = True
        if part.tag not in PROSE_TAGS or self.is_record:
            self.container = self
        if part.tag in ("article", "main", "header"):
            setattr(self, part.tag, self)
        elif part.tag in _LISTING_TAGS:
            self.listing = self

    @property
    def constant_on(self) -> int:
        """The number of pages with this block's text in its slot, or 1 if the text is not a constant of the slot."""
        return (
            self.node.constants.get(text_key(self.part.text), [1])[0]
            if self.node.constants
            else 1
        )


@dataclass(frozen=True)
class _ArticleBody:
    """The element containing the article's paragraphs, and the slot that holds most of them.

    Most of a host's pages may be duplicates of this one. ``near_copies`` counts the pages that contain its longest
    paragraph, and ``copies`` the pages that contain all of its paragraphs.
    """

    element: _Match
    slot: Wrapper
    copies: int
    near_copies: int

    def is_template(self, block: _Match, is_body_prose: bool = False) -> bool:
        """Return whether the block's text also appears on most of the pages with other articles."""
        num_pages = block.node.pages
        min_variants, num_duplicates = (
            (ENOUGH_VARIANTS, self.near_copies)
            if is_body_prose
            else (MIN_VARIANTS, self.copies)
        )
        if (
            2 * num_pages < self.slot.pages
            or min(len(self.slot.variants), num_pages) < min_variants
        ):
            return False
        # A slot that is nearly always constant counts as template even on the rare page where its text differs.
        in_template_slot = (
            not is_body_prose
            and _is_static_slot(block.node)
            and not _is_static_slot(self.slot)
        )
        return in_template_slot or 2 * block.constant_on > num_pages + num_duplicates


def extract_article_text(page: Part, wrapper: Wrapper) -> str:
    """Return the article's text blocks in document order, one per line.

    Parts that are missing from the wrapper are classified from this page alone.
    """
    blocks = _match_text_blocks(page, wrapper)
    body = _find_article_body(blocks, wrapper)
    if body is None:
        return ""
    region = _find_article_region(body.element)
    candidates = blocks[region.first : region.stop]
    if not any(block.parent.part.tag == "h1" for block in candidates):
        candidates = (
            _get_blocks_from_headline(blocks[: region.first], region, body) + candidates
        )

    last_body_idx = next(
        block.first
        for block in reversed(candidates)
        if block.container.node is body.element.node
    )
    boilerplate_indices = _find_boilerplate_record_blocks(
        region, body, blocks, last_body_idx
    )
    content_blocks = [
        block
        for block in candidates
        if block.first not in boilerplate_indices and _is_content(block, body, region)
    ]
    return "\n".join(
        block.part.text for block in _remove_template_text(content_blocks, body, region)
    )


def _match_text_blocks(page: Part, wrapper: Wrapper) -> list[_Match]:
    """Match a page against the wrapper and return its text blocks, skipping explicitly marked boilerplate."""
    matches = []
    blocks = []
    stack = [(page, wrapper, None)]
    while stack:
        part, node, parent = stack.pop()
        words = tokenize_names(part.names) if part.names else frozenset()
        has_boilerplate_name = not words.isdisjoint(BOILERPLATE_WORDS)
        is_ambiguous = has_boilerplate_name and _may_be_section(
            part, part.folded or 4 * node.instances <= wrapper.instances, parent
        )
        if part.tag and _is_boilerplate(
            part, has_boilerplate_name and not is_ambiguous, page
        ):
            continue
        matches.append(match := _Match(part, node, parent, len(blocks)))
        if not part.tag:
            blocks.append(match)
            continue
        if is_ambiguous:
            match.doubtful = match
        # A layout element with a name like "fixed-header" may wrap the whole page.
        if "header" in words and not (
            part.tags & _HEADLINE and 2 * part.plain > page.plain
        ):
            match.header = match
        nodes_by_token = {child.token: child for child in node.children}
        for child in reversed(part.children):
            token = child.token
            stack.append(
                (
                    child,
                    nodes_by_token.get(token)
                    or Wrapper(token, 1, 1, pages=1, plain_chars=child.plain),
                    match,
                )
            )
    for match in reversed(matches):
        if match.children:
            match.stop = match.children[-1].stop
    return blocks


def _is_boilerplate(part: Part, has_boilerplate_name: bool, page: Part) -> bool:
    if part.tag in BOILERPLATE_TAGS and part.tag != "form":
        return True
    if not (part.tag == "form" or has_boilerplate_name or _is_comment_section(part)):
        return False
    # Some sites wrap the whole page in one form, or in a layout element named "content-sidebar".
    contains_article = part.tags & _HEADLINE and (
        part.tags & _ARTICLE or 2 * part.plain > page.plain
    )
    return not (contains_article or part.tags & _MAIN)


def _may_be_section(part: Part, is_rare: bool, parent: _Match) -> bool:
    """Return whether an element's boilerplate-like names could describe its topic instead.

    Each name must be an id that repeats the heading, or combine ambiguous words with a topic word. The element must
    also be structured like a section, not belong to the host's template, or use those names only as anchors within
    an article.
    """
    if part.linked > part.plain or part.tags & _FORM or "hidden" in part.names:
        return False
    heading = part if part.tag in HEADING_TAGS else _get_heading(part)
    heading_words = (
        tokenize_names(tuple(block.text for block in heading.children))
        if heading
        else set()
    )
    flagged_names = {
        name: words
        for name in part.names
        if (words := tokenize_names((name,))) & BOILERPLATE_WORDS
    }
    is_anchor = (parent.article or parent.main) and all(
        name.startswith("#") for name in flagged_names
    )
    return bool(heading or part.tag == "section" or is_rare or is_anchor) and all(
        (name.startswith("#") and words <= heading_words)
        or (
            words - BOILERPLATE_WORDS - LAYOUT_WORDS
            and words & BOILERPLATE_WORDS <= AMBIGUOUS_WORDS
        )
        for name, words in flagged_names.items()
    )


def _get_heading(part: Part) -> Part | None:
    return (
        part.children[0]
        if part.children and part.children[0].tag in HEADING_TAGS
        else None
    )


def _is_comment_section(part: Part) -> bool:
    heading = part.tag in ("div", "section") and _get_heading(part)
    titles = heading.children if heading else ()
    return any(
        title.text.strip(" 0123456789():").lower() in COMMENT_HEADINGS
        for title in titles
    )


def _looks_like_record(part: Part) -> bool:
    """Return whether the element is a record with several fields, like a comment, rather than a text section."""
    if (
        part.tag not in ("article", "div", "li")
        or part.tags & _SECTION_MARKS
        or len(part.children) < 2
    ):
        return False
    return (
        len(
            {
                child.named_token
                for child in part.children
                if child.tag not in ("ul", "ol")
            }
        )
        > 1
    )


def _is_static_slot(slot: Wrapper) -> bool:
    return 10 * slot.changing_chars < slot.plain_chars


def _find_article_body(blocks: list[_Match], wrapper: Wrapper) -> _ArticleBody | None:
    """Find the element whose slots hold the most variable prose across all of the host's pages."""
    slots_by_container: dict[_Match, dict[Wrapper, list[_Match]]] = {}
    headline_containers = set()
    for block in blocks:
        if block.parent.part.tag == "h1":
            headline_containers.add(
                block.article
                or (None if block.header or block.constant_on > 1 else block.container)
            )
        if not block.header or block.header.article:
            slots_by_container.setdefault(block.container, {}).setdefault(
                block.node, []
            ).append(block)

    # If no text varies, the host's pages are duplicates and all of their prose counts.
    all_duplicates = not any(
        slot.changing_chars for slots in slots_by_container.values() for slot in slots
    )
    all_duplicates = all_duplicates and not any(
        node.changing_chars for node in wrapper.nodes()
    )

    def score_container(container: _Match) -> tuple[int, float]:
        article, main = container.article, container.main
        num_chars = sum(slot.changing_chars for slot in slots_by_container[container])
        if not num_chars and (article or main or all_duplicates):
            num_chars = (
                sum(slot.plain_chars for slot in slots_by_container[container]) / 1000
            )
        num_pages = max(slot.pages for slot in slots_by_container[container])
        num_instances = max(container.node.instances, 1)
        if container.in_record or container.doubtful:
            weight = DISCOUNT * num_chars / num_instances
        else:
            weight = num_chars / math.sqrt(num_pages * num_instances)
        if container in headline_containers or (
            container.parent and container.parent in headline_containers
        ):
            weight *= HEADLINE_BONUS
        priorities = {
            3: article and article in headline_containers,
            2: article and not article.node.repeats,
            1: main,
            0: True,
        }
        return (
            next(priority for priority, applies in priorities.items() if applies)
            if num_chars
            else -1
        ), weight

    scores = {container: score_container(container) for container in slots_by_container}
    best = max(scores, key=scores.get, default=None)
    if not best or not scores[best][1]:
        return None
    slot, paragraphs = max(
        slots_by_container[best].items(), key=lambda item: item[0].changing_chars
    )
    longest = max(paragraphs, key=lambda block: block.part.plain)
    return _ArticleBody(
        best, slot, min(block.constant_on for block in paragraphs), longest.constant_on
    )


def _find_article_region(body: _Match) -> _Match:
    """Find the element containing the whole article, walking up from sections and repeated paragraphs."""
    region = body.article or body
    while region.parent and region.part.tag not in ("article", "td"):
        node = region.node
        parent_node = region.parent.node
        in_repeated_parent = parent_node.repeats and node.holders > parent_node.holders
        if not (
            node.repeats
            or in_repeated_parent
            or (region.part.tag == "section" and not region.part.tags & _HEADLINE)
        ):
            break
        region = region.parent
    return region


def _get_blocks_from_headline(
    preceding_blocks: list[_Match], region: _Match, body: _ArticleBody
) -> list[_Match]:
    """Return the blocks from the headline up to the region. Without an h1, fall back to the heading directly above."""
    for idx in reversed(range(len(preceding_blocks))):
        if _is_headline(preceding_blocks[idx], body):
            return preceding_blocks[idx:]
    adjacent_blocks = [
        block
        for block in preceding_blocks[-1:]
        if block.parent.parent is region.parent and region.part.tag != "article"
    ]
    return [
        block
        for block in adjacent_blocks
        if block.parent.part.tag in HEADING_TAGS and not body.is_template(block)
    ]


def _is_headline(block: _Match, body: _ArticleBody) -> bool:
    if block.parent.part.tag != "h1" or body.is_template(block):
        return False
    return not block.header or len(block.node.variants) > 1 or block.main is not None


def _is_content(block: _Match, body: _ArticleBody, region: _Match) -> bool:
    """Return whether a block is neither in the page header nor a bare link. The article's own header is content."""
    tag, header = block.parent.part.tag, block.header
    if tag in HEADING_TAGS:
        return True
    if header and not (
        header.article
        or header.main
        or (region.parent and header.first >= region.first)
    ):
        return False
    if block.node.token != "#link":
        return True
    if _is_body_prose(block, body):
        return not (tag == "li" and len(block.parent.node.children) == 1)
    return block.container.part.tag in ("td", "th")


def _is_body_prose(block: _Match, body: _ArticleBody) -> bool:
    parent = block.parent.part
    return block.container.node is body.element.node and not (
        parent.names and parent.tag in PROSE_TAGS
    )


def _remove_template_text(
    blocks: list[_Match], body: _ArticleBody, region: _Match
) -> list[_Match]:
    """Remove the host's template text, except where it is part of the article's own structure.

    This keeps constant entries in a list or table that also has variable ones, and labels like "Method" above content.
    """
    retained = {
        b
        for b in blocks
        if b.parent.part.tag == "h1" or not body.is_template(b, _is_body_prose(b, body))
    }
    content_listings = {block.listing for block in retained} - {None, region.listing}
    retained.update(block for block in blocks if block.listing in content_listings)
    for next_block, block in pairwise(reversed(blocks)):
        if (
            next_block in retained
            and block not in retained
            and _is_label_for(block, next_block)
        ):
            retained.add(block)
    return [block for block in blocks if block in retained]


def _is_label_for(block: _Match, content: _Match) -> bool:
    """Return whether a block is a heading or ends in a colon, and directly precedes ``content`` in the same element."""
    scope = block.parent.parent or block.parent
    if scope.part.tag == "header" and scope.parent:
        scope = scope.parent
    is_label = block.parent.part.tag in _LABEL_TAGS or block.part.text.endswith(":")
    return is_label and block.stop == content.first < scope.stop


def _find_boilerplate_record_blocks(
    region: _Match, body: _ArticleBody, blocks: list[_Match], last_body_idx: int
) -> set[int]:
    """Return the indices of blocks in record lists that follow the last body paragraph or are under an ambiguous name."""
    body_ancestors, match = set(), body.element
    while match:
        body_ancestors.add(match.node)
        match = match.parent
    indices, queue = set(), [region]
    for element in queue:
        if (
            element.node not in body_ancestors
            and (element.doubtful or element.first > last_body_idx)
            and _is_record_container(element, body, blocks)
        ):
            indices.update(range(element.first, element.stop))
        else:
            queue += (child for child in element.children if child.children)
    return indices


def _is_record_container(
    element: _Match, body: _ArticleBody, blocks: list[_Match]
) -> bool:
    """Return whether an element is a record, contains records, or has repeated divs under a template heading."""
    if any(
        match.part.tag == "article" or match.is_record
        for match in (element, *element.children)
    ):
        return True
    heading = element.children[0]
    has_template_heading = heading.part.tag in HEADING_TAGS and any(
        map(body.is_template, blocks[heading.first : heading.stop])
    )
    return has_template_heading and any(
        child.part.tag == "div" and child.node.repeats for child in element.children
    )
