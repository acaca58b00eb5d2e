"""Split an HTML page into text blocks, each with a hash of its enclosing DOM subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their effect on text extraction: void, hidden and block-level.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main menu nav ol section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social "
    "sponsor sponsored subscribe widget".split()
)
# Class names that describe a page's state or subject, such as has-sidebar or tag-social.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block with its subtree hash and markup-derived article and boilerplate flags."""

    text: str
    subtree: int
    in_article: bool
    furniture: bool


@dataclass(eq=False)
class _Element:
    """A block-level element. ``path`` hashes its tag path; ``subtree`` also covers its content."""

    tag: str
    parent: "_Element | None" = None
    path: int = 0
    article: "_Element | None" = None
    in_main: bool = False
    furniture: bool = False
    suspect: bool = False
    titled: bool = False
    chars: int = 0
    subtree: int = 0
    content: list[str] = field(default_factory=list)


class _TextRun(NamedTuple):
    text: str
    owner: _Element
    is_links: bool


def extract_blocks(html: str) -> list[Block]:
    """Extract the visible text blocks in document order.

    Entities are decoded and whitespace is collapsed. Any string is accepted, even malformed HTML.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()

    root = parser.elements[0]
    for element in parser.elements[1:]:
        # Exempt forms and keyword matches that contain the title and most of the page's text.
        wraps_page = element.titled and 2 * element.chars > root.chars
        element.furniture |= element.parent.furniture or (
            element.suspect and not wraps_page
        )

    content_runs, article_runs = _find_article(
        [run for run in parser.runs if not run.owner.furniture]
    )
    return [
        Block(
            run.text,
            run.owner.subtree >> 1,
            run in article_runs,
            run not in content_runs,
        )
        for run in parser.runs
    ]


def _find_article(runs: list[_TextRun]) -> tuple[set[_TextRun], set[_TextRun]]:
    """Return the candidate content runs and the subset confidently identified as the article."""
    runs = [run for run in runs if run.owner.in_main] or runs
    prose_runs = [run for run in runs if not run.is_links]
    tagged_runs = [run for run in runs if run.owner.article]
    titled_runs = [run for run in tagged_runs if run.owner.article.titled]
    if titled_runs or 4 * _count_chars(tagged_runs) > _count_chars(prose_runs):
        return set(titled_runs or tagged_runs), set(titled_runs or tagged_runs)

    def get_container(run: _TextRun) -> _Element:
        return run.owner.parent if run.owner.tag in _PROSE_TAGS else run.owner

    char_counts = Counter()
    for run in prose_runs:
        char_counts[get_container(run)] += len(run.text)
    largest_container = max(char_counts, key=char_counts.get, default=None)
    article_runs = {run for run in runs if get_container(run) is largest_container}
    return article_runs.union(prose_runs), article_runs


def _count_chars(runs: list[_TextRun]) -> int:
    return sum(len(run.text) for run in runs)


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {
        word.lower().rstrip("0123456789")
        for word in _IDENTIFIER_WORD_PATTERN.findall(names)
    } & (_BOILERPLATE_KEYWORDS)


class _BlockParser(HTMLParser):
    """Hashes subtrees bottom-up as elements close, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("html")]
        self.runs: list[_TextRun] = []
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._depth = Counter()
        self._hidden = 0
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._hidden:
            self._end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while is_block and (
            self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self._block.tag)

        attributes = {name: value or "" for name, value in attrs}
        has_class_or_id = "class" in attributes or "id" in attributes
        keywords = _find_boilerplate_keywords(attributes) if has_class_or_id else set()
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (
                "style" in attributes
                and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
            )
            or bool(
                keywords
                and not is_block
                and not self._depth["pre"] + self._depth["code"]
            )
        )
        self._open.append((tag, is_hidden))
        self._depth[tag] += 1
        self._hidden += is_hidden
        if is_block:
            self._begin_element(tag, attributes, keywords)

    def handle_endtag(self, tag):
        closed_tag = None
        while self._depth[tag] and closed_tag != tag:
            closed_tag = self._close_innermost()

    def handle_data(self, data):
        if not self._hidden:
            self._pieces.append(data)
            if self._depth["a"]:
                self._linked.append(data)

    def close(self):
        super().close()
        while self._open:
            self._close_innermost()
        self._end_element()

    def _begin_element(
        self, tag: str, attributes: dict[str, str], keywords: set[str]
    ) -> None:
        parent = self._block
        role = attributes.get("role", "").lower()
        element = _Element(
            tag, parent, xxhash.xxh3_64_intdigest(tag, parent.path), parent.article
        )
        # An article's header contains its title, so only page-level headers are boilerplate.
        allowed = {"header"} if parent.article else set()
        element.furniture = role in _BOILERPLATE_ROLES or (
            tag in _BOILERPLATE_TAGS and tag not in allowed
        )
        element.suspect = tag == "form" or bool(keywords - allowed)
        element.in_main = parent.in_main or "main" in (tag, role)
        element.titled = tag == "h1" or "main" in (tag, role)
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            element.article = parent.article or element
        self.elements.append(element)
        self._block = element

    def _close_innermost(self) -> str:
        tag, is_hidden = self._open.pop()
        if tag in _BLOCK_TAGS:
            self._end_element()
        self._depth[tag] -= 1
        self._hidden -= is_hidden
        return tag

    def _end_element(self) -> None:
        self._end_run()
        element, parent = self._block, self._block.parent
        element.subtree = xxhash.xxh3_64_intdigest(
            "\n".join(element.content), element.path
        )
        if parent:
            parent.content.append(f"\t{element.subtree}")
            parent.chars += element.chars
            parent.titled |= element.titled
            self._block = parent

    def _end_run(self) -> None:
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        if words:
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._linked).split()))
            self.runs.append(
                _TextRun(
                    text, self._block, link_chars >= 0.7 * (len(text) - len(words) + 1)
                )
            )
            self._block.content.append(text)
            self._block.chars += len(text)
        self._pieces, self._linked = [], []
