"""Wrapper induction: learning a site's template from the DOM trees of a sample of its pages.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes
are inserted, as in partial tree alignment (Zhai and Liu, 2005). Each slot of the wrapper thus
collects the text that different pages have at the same position. Constant text is template. The
main content is the subtree whose slots hold most of the varying text.

Menus, ads and comments vary too, so links carry no weight, and neither do elements whose tag,
role, class or id marks them as boilerplate.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from math import sqrt

from tillroll.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node

# Body text tags. A run of these shares one slot, because its length varies between pages.
_FLOW_TAGS = HEADING_TAGS.union(
    [TEXT_TAG], "p pre blockquote ul ol li dl dt dd figure".split()
)
_TEXT_RUN_LABEL = "#run"
# Above this limit an element is treated as a list: small unnamed children share one slot per tag.
_MAX_CHILDREN = 48

_BOILERPLATE_TAGS = frozenset(
    "aside audio canvas dialog footer menu nav object video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer form gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Modifier classes like "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_RE = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text is template if it occurs on this fraction of a slot's pages. Articles occasionally share a
# paragraph, so main text must also reach the minimum page count; for a small notice, that suffices.
_TEMPLATE_SHARE = 0.8
_MIN_PAGES = 3
# A child contains the content if it has more than _CONTENT_SHARE of the weight, and its parent has
# neither a headline nor more than _NOISE_SHARE of the weight in body text of its own.
_CONTENT_SHARE = 0.5
_NOISE_SHARE = 0.1
# An element is a menu if its fraction of non-link text is below this threshold.
_MENU_SHARE = 0.3


class Slot:
    """A position in the template, holding each page's nodes at that position."""

    def __init__(self, label: str, page: int, nodes: list[Node]):
        """Build the slot subtree for one page's nodes; repeated siblings share a slot."""
        self.label = label
        self.nodes = {page: nodes}
        child_nodes = (
            []
            if label == _TEXT_RUN_LABEL
            else [child for node in nodes for child in node.children]
        )
        self.children = [
            Slot(name, page, group)
            for name, group in _group_siblings(child_nodes, len(nodes) > 1)
        ]

    def absorb(self, other: "Slot", matches: dict) -> None:
        """Merge an aligned tree into this one, combining matched slots and inserting the rest."""
        self.nodes.update(other.nodes)
        position = 0
        for child in other.children:
            if child in matches:
                matched_slot, child_matches = matches[child]
                matched_slot.absorb(child, child_matches)
                position = self.children.index(matched_slot)
            else:
                self.children.insert(position, child)
            position += 1


def match_trees(left: Slot, right: Slot) -> tuple[int, dict]:
    """Return the size and pairs of the maximum matching that preserves labels, parents and order.

    The pairs map each matched child of ``right`` to its match in ``left`` and their nested pairs.
    """
    if left.label != right.label:
        return 0, {}
    common_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    left_children = [child for child in left.children if child.label in common_labels]
    right_children = [child for child in right.children if child.label in common_labels]
    row = [(0, {})] * (len(right_children) + 1)
    for left_child in left_children:
        prev_row, row = row, row[:1]
        for j, right_child in enumerate(right_children):
            best = row[-1] if row[-1][0] > prev_row[j + 1][0] else prev_row[j + 1]
            size, pairs = match_trees(left_child, right_child)
            if prev_row[j][0] + size > best[0]:
                best = prev_row[j][0] + size, prev_row[j][1] | {
                    right_child: (left_child, pairs)
                }
            row.append(best)
    return row[-1][0] + 1, row[-1][1]


class Wrapper:
    """A template learned from a sample of one host's pages."""

    def __init__(self, pages: Sequence[Node]):
        """Align the pages, clearing their boilerplate in place. Duplicate pages count once."""
        self._root = Slot("body", -1, [])
        first_index_by_text: dict[tuple[str, ...], int] = {}
        self._originals = []
        for page_index, page in enumerate(pages):
            _clear_boilerplate(page, _count_non_link_chars(page), in_article=False)
            texts = tuple(leaf.text for leaf in _find_text_nodes([page]))
            self._originals.append(first_index_by_text.setdefault(texts, page_index))
            if self._originals[-1] == page_index:
                tree = Slot("body", page_index, [page])
                self._root.absorb(tree, match_trees(self._root, tree)[1])
        self._pages_with: dict[Slot, Counter] = {}
        self._weights: dict[tuple[Slot, int], float] = {}
        self._weigh(self._root)

    def main_text(self, page: int) -> str:
        """Return a page's content blocks, one per line, excluding template text and menus."""
        page = self._originals[page]
        content = self._content(page)
        nodes = content.nodes[page]
        main_template, other_template = set(), set()
        for parent, run in _iter_text_runs(content, page):
            template_threshold = max(_TEMPLATE_SHARE * len(run.nodes), 2)
            is_notice = parent.label.startswith("div") and not _find_by_tags(
                run.nodes[page], HEADING_TAGS
            )
            if self._weights[run, page] > _NOISE_SHARE * self._weights[content, page]:
                main_template |= self._shared(
                    run, page, max(template_threshold, _MIN_PAGES)
                )
            else:
                min_pages = (
                    min(template_threshold, _MIN_PAGES)
                    if is_notice
                    else template_threshold
                )
                other_template |= self._shared(run, page, min_pages)
        excluded = main_template | other_template
        # Pages with the same headline and paragraphs are versions of one article.
        if main_template and excluded.intersection(
            _find_text_nodes_in_tags(nodes, {"h1"})
        ):
            excluded = other_template.difference(
                _find_text_nodes_in_tags(nodes, {"h1"})
            )
        excluded.update(_find_text_nodes(_find_menus(nodes)))
        return "\n".join(
            leaf.text for leaf in _find_text_nodes(nodes) if leaf not in excluded
        )

    def _shared(self, run: Slot, page: int, min_pages: float) -> set[Node]:
        leaves = _find_text_nodes(run.nodes[page])
        return {
            leaf for leaf in leaves if self._pages_with[run][leaf.text] >= min_pages
        }

    def _weigh(self, slot: Slot) -> Counter:
        """Score each page's non-link text in a subtree, discounting text found on several pages.

        A slot's weight on a page is the geometric mean of that score and the slot's mean score, so
        both a short article in the usual position and a long one in an unusual position are found.
        """
        scores = sum(map(self._weigh, slot.children), Counter())
        if slot.label == _TEXT_RUN_LABEL:
            leaves_by_page = {
                page: _find_text_nodes(nodes) for page, nodes in slot.nodes.items()
            }
            counts = Counter(
                text
                for leaves in leaves_by_page.values()
                for text in {leaf.text for leaf in leaves}
            )
            self._pages_with[slot] = counts
            for page, leaves in leaves_by_page.items():
                scores[page] = sum(
                    _count_non_link_chars(leaf) / counts[leaf.text] ** 3
                    for leaf in leaves
                )
        mean_score = scores.total() / len(slot.nodes)
        self._weights.update(
            {(slot, page): sqrt(mean_score * scores[page]) for page in slot.nodes}
        )
        return scores

    def _content(self, page: int) -> Slot:
        """Descend from the root by weight to the deepest slot that contains the whole article."""
        slot = self._root
        while slot.label != "article" and (
            child := self._holder_of_article(slot, page)
        ):
            slot = child
        return slot

    def _holder_of_article(self, slot: Slot, page: int) -> Slot | None:
        """Return the child that contains the whole article, or None if no single child does."""
        weights = {
            child: self._weights[child, page]
            for child in slot.children
            if page in child.nodes
        }
        total = sum(weights.values())
        flow_slots = [
            child for child in weights if child.nodes[page][0].tag in _FLOW_TAGS
        ]
        headline_slots = [
            child for child in weights if self._has_own_heading(child, page, {"h1"})
        ]
        for child in sorted(headline_slots, key=weights.get, reverse=True):
            has_body = (
                len(_find_by_tags(child.nodes[page], {"p"})) > 2
                and weights[child] > total / 4
            )
            if child not in flow_slots and (
                has_body or child.label in ("article", "main")
            ):
                return child
        heaviest = max(weights, key=weights.get, default=None)
        spans_children = (
            not total
            or weights[heaviest] <= _CONTENT_SHARE * total
            or sum(weights[child] for child in flow_slots) > _NOISE_SHARE * total
            or any(
                self._has_own_heading(child, page, HEADING_TAGS) for child in flow_slots
            )
            or (headline_slots and heaviest not in headline_slots)
            or (flow_slots and len(heaviest.nodes[page]) > 1)
            # A long list can outweigh a sibling article through its item count alone.
            or _is_long_list(heaviest, slot, page)
            or sum(
                child.label.startswith("section") and weights[child] > 0
                for child in weights
            )
            > 1
        )
        return None if spans_children else heaviest

    def _has_own_heading(self, slot: Slot, page: int, tags: Set[str]) -> bool:
        """Check the page's subtree for a ``tags`` heading that is not a link or on most pages."""
        return any(
            _count_non_link_chars(leaf)
            and self._pages_with[run][leaf.text] <= max(len(run.nodes) / 2, 1)
            for _, run in _iter_text_runs(slot, page)
            for leaf in _find_text_nodes_in_tags(run.nodes[page], tags)
        )


def _node_label(node: Node) -> str:
    """Return the label used to match nodes: the tag and the first class or id, without digits."""
    name = (node.attributes.get("class") or node.attributes.get("id") or "").split()[:1]
    if node.tag in HEADING_TAGS or (node.tag in _FLOW_TAGS and not name):
        return _TEXT_RUN_LABEL
    if not name or node.tag in ("article", "main"):
        return node.tag
    return f"{node.tag}.{re.sub('[0-9]', '', name[0])}"


def _group_siblings(
    siblings: list[Node], in_list: bool
) -> list[tuple[str, list[Node]]]:
    """Group siblings into slots: one per text run, element class or kind of list item."""
    groups: dict[object, tuple[str, list[Node]]] = {}
    position = 0
    for node in siblings:
        label = _node_label(node)
        position += label != _TEXT_RUN_LABEL and "." not in label
        key = label if in_list or "." in label else (label, position)
        groups.setdefault(key, (label, []))[1].append(node)
    if in_list or len(groups) <= _MAX_CHILDREN:
        return list(groups.values())
    max_item_chars = _NOISE_SHARE * sum(map(_count_non_link_chars, siblings))
    groups = {}
    for node in siblings:
        label = _node_label(node)
        is_unnamed = label != _TEXT_RUN_LABEL and "." not in label
        needs_own_slot = is_unnamed and (
            _count_non_link_chars(node) > max_item_chars
            or _find_by_tags([node], {"h1"})
        )
        groups.setdefault(node if needs_own_slot else label, (label, []))[1].append(
            node
        )
    return list(groups.values())


def _is_long_list(slot: Slot, parent: Slot, page: int) -> bool:
    """Return whether a page's elements share this slot only as unnamed items of a long list."""
    return (
        "." not in slot.label and len(slot.nodes[page]) > len(parent.nodes[page]) == 1
    )


def _clear_boilerplate(element: Node, page_chars: int, in_article: bool) -> None:
    """Empty boilerplate descendants in place, keeping the elements as anchors for alignment."""
    for node in element.children:
        if not node.children:
            continue
        names = " ".join(
            node.attributes.get(name, "") for name in ("class", "id", "role")
        )
        words = {
            word.lower() for word in _NAME_WORD_RE.findall(_MODIFIER_RE.sub("", names))
        } | {node.tag}
        is_boilerplate = not words.isdisjoint(
            _BOILERPLATE_WORDS
        ) and not _wraps_article(node, page_chars)
        if is_boilerplate or node.tag in _BOILERPLATE_TAGS or _is_hidden(node):
            node.children = []
        elif "header" in words and (
            node.tag == "header" or not _wraps_article(node, page_chars)
        ):
            node.children = (
                _find_by_tags(node.children, HEADING_TAGS) if in_article else []
            )
        else:
            _clear_boilerplate(
                node, page_chars, in_article or not words.isdisjoint(_ARTICLE_WORDS)
            )


def _is_hidden(element: Node) -> bool:
    style = element.attributes.get("style", "")
    return "hidden" in element.attributes or bool(_HIDDEN_STYLE_RE.search(style))


def _find_menus(nodes: Sequence[Node]) -> list[Node]:
    """Find lists and containers with high link density, except lists directly under an article."""
    menus = []
    for parent in nodes:
        for node in parent.children:
            is_container = node.tag not in _FLOW_TAGS or (
                node.tag in ("ul", "ol") and parent.tag != "article"
            )
            if is_container and _count_non_link_chars(
                node
            ) < _MENU_SHARE * _count_chars(node):
                menus.append(node)
            elif node.tag not in _FLOW_TAGS and node.tag != "table":
                menus += _find_menus([node])
    return menus


def _wraps_article(element: Node, page_chars: int) -> bool:
    """Return whether an element contains the article despite its name, e.g. a page-wide form."""
    return (
        bool(_find_by_tags([element], {"h1", "main"}))
        and _count_non_link_chars(element) > page_chars / 2
    )


def _find_by_tags(nodes: Sequence[Node], tags: Set[str]) -> list[Node]:
    matches = []
    for node in nodes:
        matches += [node] if node.tag in tags else _find_by_tags(node.children, tags)
    return matches


def _find_text_nodes(nodes: Sequence[Node]) -> list[Node]:
    return _find_by_tags(nodes, {TEXT_TAG})


def _find_text_nodes_in_tags(nodes: Sequence[Node], tags: Set[str]) -> list[Node]:
    return _find_text_nodes(_find_by_tags(nodes, tags))


def _count_chars(node: Node) -> int:
    return len(node.text) + sum(map(_count_chars, node.children))


def _count_non_link_chars(node: Node) -> int:
    return (
        len(node.text)
        - node.link_chars
        + sum(map(_count_non_link_chars, node.children))
    )


def _iter_text_runs(
    slot: Slot, page: int, parent: Slot | None = None
) -> Iterator[tuple[Slot, Slot]]:
    """Yield ``(parent, run)`` for each of a page's text runs in the slot's subtree."""
    if page in slot.nodes:
        if slot.label == _TEXT_RUN_LABEL:
            yield parent, slot
        for child in slot.children:
            yield from _iter_text_runs(child, page, slot)
