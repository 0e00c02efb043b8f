"""Generate synthetic training pages with random layouts and known main text.

The pages cover boilerplate that may be missing from a crawl's well-annotated pages, marked up with
semantic tags, descriptive class names or no hints at all. The model does not use the words
themselves as features, so the text is filler.
"""

from random import Random

from earshot.llm.html.dom import ATTRIBUTE_CUES


class _SyntheticPage:
    """Builder for one synthetic page. ``main`` accumulates the ground-truth article lines."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.semantic = self.random.choice((0.0, 0.0, 0.7, 1.0))
        self.named = self.random.choice((0.0, 0.9, 1.0, 1.0))
        self.main = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def any_of(self, *candidates) -> str:
        """Sample ``(builder, probability)`` pairs and concatenate their output in random order."""
        fragments = [
            build() for build, probability in candidates if self.chance(probability)
        ]
        return "".join(self.random.sample(fragments, len(fragments)))

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(f"w{self.random.randrange(10_000)}" for _ in range(count))

    def name(self, cue: str | None, named: float = 0) -> str:
        use_cue = cue and self.chance(max(self.named, named))
        return self.random.choice(ATTRIBUTE_CUES[cue]) if use_cue else "x"

    def box(
        self, inner: str, tag: str = "div", cue: str | None = None, named: float = 0
    ) -> str:
        tag = tag if self.chance(self.semantic) else "div"
        return f'<{tag} class="{self.name(cue, named)}">{inner}</{tag}>'

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1 + max_words // 4, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words), 2, 8)
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"

    def blurb(self, max_words: int = 40) -> str:
        text = self.words(2, max_words) + (self.link() if self.chance(0.3) else "")
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def caption(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>" if self.chance(0.6) else ""

    def menu(self) -> str:
        return self.box(self.links(), "nav", "menu_cue")

    def masthead(self) -> str:
        site_name = self.link() if self.chance(0.6) else self.words(1, 4)
        logo = (
            f"<h1>{site_name}</h1>" if self.chance(0.2) else f"<div>{site_name}</div>"
        )
        extras = self.any_of(
            (self.menu, 0.6), (lambda: self.blurb(40), 0.3), (self.form, 0.1)
        )
        return self.box(logo + extras, "header", "header_cue")

    def advert(self, named: float = 0.5) -> str:
        return self.insert("advert_cue", named)

    def notice(self, named: float = 0.5) -> str:
        return self.insert("notice_cue", named)

    def insert(self, cue: str, named: float) -> str:
        if self.chance(0.15):
            return self.box(self.words(2, 60), "p", cue, 1)
        return self.box(self.blurb(80), "div", cue, named)

    def form(self) -> str:
        return f"<form>{self.blurb(20)}<label>{self.words(1, 3)}</label><input></form>"

    def related(self) -> str:
        return self.box(self.caption() + self.links(10), "div", "advert_cue")

    def sidebar(self) -> str:
        def build_widget() -> str:
            inner = self.caption() + (
                self.links(6) if self.chance(0.5) else self.blurb(300)
            )
            return self.box(inner) if self.chance(0.5) else inner

        return self.box(self.some(build_widget, 1, 3), "aside", "side_cue")

    def comments(self) -> str:
        tag = self.random.choice(("div", "div", "li", "article"))
        has_author = self.chance(0.8)
        is_wrapped = self.chance(1 - 0.25 * self.named)
        max_comments = self.random.choice((2, 4, 4, 12))

        def build_comment() -> str:
            name = self.link() if self.chance(0.5) else self.words(1, 4)
            author = f"<div>{name}</div>" if has_author else ""
            body = self.some(lambda: f"<p>{self.words(4, 120)}</p>", 1, 2)
            return self.box(author + body, tag, "comment_cue") if is_wrapped else body

        return self.box(
            self.caption() + self.some(build_comment, 1, max_comments),
            "section",
            "comment_cue",
        )

    def footer(self) -> str:
        return self.box(
            self.blurb(60) + self.any_of((self.links, 0.4)), "footer", "menu_cue"
        )

    def line(self, tag: str, min_words: int, max_words: int) -> str:
        """Return the HTML for one article line and append its text to ``main``."""
        parts = [self.words(min_words, max_words)]
        markup = parts[0]
        if tag in ("p", "div") and self.chance(0.25):
            parts += [self.words(1, 4), self.words(2, 20)]
            markup = f'{parts[0]} <a href="/">{parts[1]}</a> <em>{parts[2]}</em>'
        self.main.append(" ".join(parts))
        return f"<{tag}>{markup}</{tag}>"

    def passage(self, paragraph_tag: str) -> str:
        def build_row() -> str:
            return f"<tr>{self.some(lambda: self.line('td', 1, 4), 2, 3)}</tr>"

        weighted_builders = (
            (lambda: self.line(paragraph_tag, 12, 200), 50),
            (lambda: self.line(paragraph_tag, 1, 12), 12),
            (lambda: self.line("h2", 1, 8) + self.line(paragraph_tag, 12, 200), 8),
            (lambda: f"<ul>{self.some(lambda: self.line('li', 1, 20), 2, 4)}</ul>", 4),
            (lambda: f"<blockquote>{self.line('p', 5, 60)}</blockquote>", 2),
            (lambda: self.line("pre", 3, 60), 2),
            (lambda: f"<table>{self.some(build_row, 1, 3)}</table>", 2),
            (lambda: self.advert(named=1), 4),
            (lambda: f"<aside>{self.blurb()}</aside>", 1),
            (lambda: self.notice(named=1), 2),
            (self.related, 2),
            (self.form, 1),
        )
        return self.random.choices(*zip(*weighted_builders))[0]()

    def article(self) -> str:
        title = (
            self.line("h1" if self.chance(0.85) else "h2", 1, 14)
            if self.chance(0.9)
            else ""
        )
        if title and self.chance(0.2):
            title = self.box(title, "header", "header_cue")
        paragraph_tag = "p" if self.chance(0.9) else "div"

        def build_section(max_passages: int) -> str:
            intro = self.line(paragraph_tag, 3, 200)
            return intro + self.some(
                lambda: self.passage(paragraph_tag), 0, max_passages
            )

        if self.chance(0.15):
            body = self.some(lambda: self.box(build_section(4), "section"), 2, 3)
        else:
            body = build_section(self.random.choice((1, 6, 14)))
        if self.chance(0.3):
            body = self.box(body, "div", "content_cue")
        boilerplate = self.any_of(
            (self.related, 0.1),
            (self.comments, 0.15 * self.named),
            (lambda: self.advert(named=1), 0.1),
            (lambda: self.notice(named=1), 0.1),
        )
        if self.semantic and self.chance(0.1):
            boilerplate += f"<footer>{self.blurb(10)}</footer>"
        inner = title + body + boilerplate
        return self.box(inner, "article", "content_cue") if self.chance(0.9) else inner

    def columns(self, content: str) -> str:
        """Place the content between optional sidebars, occasionally using a layout table."""
        if self.chance(0.9):
            return (
                self.any_of((self.sidebar, 0.2))
                + content
                + self.any_of((self.sidebar, 0.4))
            )
        cells = [
            ("menu_cue", self.links()),
            ("content_cue", content),
            ("side_cue", self.blurb(80)),
        ]
        row = "".join(
            f'<td class="{self.name(cue)}">{inner}</td>' for cue, inner in cells
        )
        return f"<table><tr>{row}</tr></table>"

    def page(self) -> str:
        content = self.article()
        if self.chance(0.08):
            return content
        content += self.any_of(
            (self.comments, 0.4), (self.related, 0.3), (self.form, 0.1)
        )
        if self.chance(0.4):
            content = self.box(
                self.any_of((self.menu, 0.2)) + content, "main", "content_cue"
            )
        content = self.columns(content)
        if self.chance(0.3):
            class_name = self.random.choice(("row", "content", "has-sidebar"))
            content = f'<div class="{class_name}">{content}</div>'
        header = self.any_of(
            (self.masthead, 0.6),
            (self.menu, 0.6),
            (self.advert, 0.4),
            (self.notice, 0.3),
        )
        footer = self.any_of((self.footer, 0.9), (self.notice, 0.2), (self.advert, 0.2))
        wrapper_tag = self.random.choices(("body", "div", "form"), (70, 27, 3))[0]
        depth = self.random.randint(1, 20) if self.chance(0.1) else 0
        return (
            f"<{wrapper_tag}>{'<div>' * depth}{header}{content}{footer}</{wrapper_tag}>"
        )


def random_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. Deterministic for a given seed."""
    builder = _SyntheticPage(seed)
    return builder.page(), "\n".join(builder.main)
