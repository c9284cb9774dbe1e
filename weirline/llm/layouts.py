"""Generate synthetic training pages with known main text, since crawled pages are unlabelled.

The extractor does not use word content, so filler text is sufficient. The generator varies what
it does use: which regions a page has, their position, length and link density, and whether they
are identified by semantic tags, class names or neither.
"""

from collections.abc import Iterator
from random import Random

from weirline.llm.dom import WORD_KINDS


def generate_synthetic_pages(
    n_pages: int = 800, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for randomly generated pages."""
    rng = Random(seed)
    for _ in range(n_pages):
        generator = _LayoutGenerator(rng)
        yield generator.page(), "\n".join(generator.answer)


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.answer: list[str] = []
        self.n_texts = 0
        self.uses_tags, self.uses_names = self.chance(0.6), self.chance(0.75)
        # Without semantic tags, a very short article is indistinguishable from a notice.
        self.wordiness = rng.choice((3 if self.uses_tags else 40, 12, 40, 80, 200))

    def page(self) -> str:
        if self.chance(0.08):
            content_builders = (
                self.article,
                self.section,
                lambda: self.text(self.wordiness, main=True),
            )
            return self.random.choice(content_builders)()
        sidebar = self.sidebar() if self.chance(0.6) else ""
        main_column = self.some(0.2, self.menu, self.advert) + self.some(
            0.92, self.article
        )
        main_column += self.some(0.05, self.article)
        main_column += self.some(
            0.35, self.related, self.advert, self.comments, self.form
        )
        if self.chance(0.5):
            main_column = self.region("main", "content", main_column)
        content = sidebar + main_column if self.chance(0.4) else main_column + sidebar
        if self.chance(0.5):
            class_name = self.random.choice(("row", "wrap", "content", "has-sidebar"))
            content = f'<div class="{class_name}">{content}</div>'
        if not self.uses_tags and self.chance(0.15):
            rows = self.text(4), f"{self.links()}<td>{content}", self.text(8)
            return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        body = (
            self.some(0.55, self.notice, self.header, self.menu, self.advert) + content
        )
        body += self.some(0.2, self.comments, self.advert, self.form) + self.some(
            0.85, self.footer
        )
        body += self.some(0.15, self.notice)
        wrapper = self.random.choice(
            (*["{}"] * 6, *["<div>{}</div>"] * 3, "<form>{}</form>")
        )
        return wrapper.format(body)

    def article(self) -> str:
        title = ""
        if self.chance(0.85):
            tag = "h1" if self.chance(0.85) else "h2"
            title = f"<{tag}>{self.text(12, main=True)}</{tag}>"
            if self.uses_tags and self.chance(0.3):
                title = f"<header>{title}</header>"
        sections = [self.section() for _ in range(self.random.choice((1, 1, 1, 2, 4)))]
        wrapper = self.random.choice(
            ("{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>")
        )
        body = "".join(map(wrapper.format, sections))
        if self.chance(0.3):
            body = self.region("div", "content", body)
        if self.uses_names or self.uses_tags:
            body += self.some(0.2, self.related, self.footer, self.comments, self.form)
        if self.chance(0.08):
            return title + body
        return self.region(
            "article" if self.chance(0.8) else "div", "content", title + body
        )

    def section(self) -> str:
        parts = [f"<p>{self.text(self.wordiness, main=True)}</p>"]
        for _ in range(self.random.randrange(-1, 6)):
            wrapper, tag, n_items, max_words = self.random.choice(
                (
                    *[("{}", "p", 1, self.wordiness)] * 8,
                    ("{}", "p", 1, 3),
                    ("{}", "h2", 1, 8),
                    ("{}", self.random.choice(("div", "pre", "blockquote")), 1, 40),
                    ("<blockquote>{}</blockquote>", "p", 1, 40),
                    ("<figure><img>{}</figure>", "figcaption", 1, 12),
                    ("<ul>{}</ul>", "li", 4, 14),
                    ("<table><tr>{}</tr></table>", "td", 3, 3),
                )
            )
            items = (
                f"<{tag}>{self.text(max_words, main=True)}</{tag}>"
                for _ in range(n_items)
            )
            parts.append(wrapper.format("".join(items)))
            if self.uses_names:
                parts.append(
                    self.some(0.04, self.advert, self.advert, self.notice, self.menu)
                )
            if self.uses_tags:
                parts.append(self.some(0.04, self.sidebar, self.form))
        return "".join(parts)

    def header(self) -> str:
        tag = self.random.choice(("h1", "div", "p", "a"))
        inner_html = f"<{tag}>{self.text(4)}</{tag}>" + self.some(
            0.4, self.prose, self.menu
        )
        return self.region("header", "frame", inner_html)

    def footer(self) -> str:
        return self.region("footer", "frame", self.some(0.4, self.links) + self.prose())

    def menu(self) -> str:
        return self.region("nav", "menu", self.links())

    def sidebar(self) -> str:
        inner_html = self.some(
            0.5, self.heading, self.links, self.prose, self.teasers, self.advert
        )
        return self.region("aside", "side", inner_html)

    def related(self) -> str:
        return self.region("div", "side", self.some(0.6, self.heading) + self.links(10))

    def advert(self) -> str:
        return self.region(
            "div", "advert", self.prose() + self.some(0.3, lambda: self.link(4))
        )

    def notice(self) -> str:
        return self.region(
            "div", "notice", self.prose() + self.some(0.5, lambda: self.link(2))
        )

    def form(self) -> str:
        intro = self.some(0.5, self.heading, self.prose)
        return f"<form>{intro}<label>{self.text(3)}</label></form>"

    def comments(self) -> str:
        tag = self.random.choice(("div", "li", "article"))
        has_author = self.chance(0.7) or not self.uses_names
        wrap_in_region = self.chance(0.6)
        posts = ""
        for _ in range(self.random.randint(1, 6)):
            post = f"<div>{self.text(4)}</div>" * has_author + f"<p>{self.text(90)}</p>"
            posts += (
                self.region(tag, "comment", post)
                if wrap_in_region
                else f"<{tag}>{post}</{tag}>"
            )
        return self.region("section", "comment", self.some(0.6, self.heading) + posts)

    def teasers(self) -> str:
        teasers = (f"<h3>{self.link(8)}</h3><p>{self.text(25)}</p>" for _ in range(3))
        return "".join(self.region("article", "content", teaser) for teaser in teasers)

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(1, 6))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.text(max_words)}</a>'

    def heading(self) -> str:
        return f"<h3>{self.text(3)}</h3>"

    def prose(self) -> str:
        text = self.text(self.random.choice((8, 25, 80)))
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def region(self, tag: str, kind: str, inner_html: str) -> str:
        tag = tag if self.uses_tags else "div"
        has_semantic_class = self.uses_names and (
            tag in ("div", "section") or self.chance(0.4)
        )
        class_name = (
            self.random.choice(WORD_KINDS[kind].split())
            if has_semantic_class
            else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def text(self, max_words: int, main: bool = False) -> str:
        """Generate unique filler. Main text is recorded as ground truth and may contain a link."""
        self.n_texts += 1
        words = [f"w{self.n_texts}", *["filler"] * self.random.randrange(max_words)]
        if main:
            self.answer.append(" ".join(words))
            if len(words) > 3 and self.chance(0.25):
                words[1], words[3] = f'<a href="/">{words[1]}', f"{words[3]}</a>"
        return " ".join(words)

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
