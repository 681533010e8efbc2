"""Chat templates: role ordering rules, turn delimiters and loss masking settings."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exists, lit, regexp_replace, when

# Initial state of a conversation, before the first turn.
START_STATE = None


@dataclass(frozen=True)
class Role:
    """A role's turn delimiters and its transitions in the conversation state machine.

    The state is the role of the previous turn. `follows` lists the states this role may follow,
    and `may_end` allows it to end a conversation. If `trained`, its text contributes to the loss.
    """

    opening: str
    closing: str
    follows: tuple[str | None, ...] = ()
    may_end: bool = False
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format, defined by its named `roles` and the `controls` reserved for delimiters.

    A conversation begins with `start`. Unrecognized roles use the delimiters of `unknown`, with
    the role name and `after_name` before the text. With `train_closing`, the closing delimiter of
    a trained role also contributes to the loss, so that the model learns when to stop.

    Control strings in a text are escaped by inserting `escape` after their first character.
    Sequences that differ from a control string only by escape characters are escaped too, which
    keeps escaping reversible without changing other text. Raises `ValueError` if the delimiters
    are ambiguous.
    """

    roles: Mapping[str, Role]
    unknown: Role
    after_name: str
    controls: tuple[str, ...]
    start: str = ""
    escape: str = "\\"
    train_closing: bool = False

    def __post_init__(self):
        openings = [role.opening for role in self.speakers]
        before_text = [*openings, self.after_name]
        after_text = [*(role.closing for role in self.speakers), self.after_name]
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and none may escape"
            )
        if not all(
            any(c in delim for c in self.controls) for delim in before_text + after_text
        ):
            raise ValueError("every mark must contain a control string")
        if sum(a.startswith(b) for a in openings for b in openings) > len(openings):
            raise ValueError("no opening may begin with another")
        for head, tail in (
            (c[:k], c[k:]) for c in self.controls for k in range(1, len(c))
        ):
            head_overlaps = any(
                delim.endswith(head) or head.endswith(delim) for delim in before_text
            )
            tail_overlaps = any(
                delim.startswith(tail) or tail.startswith(delim) for delim in after_text
            )
            if head_overlaps or tail_overlaps:
                raise ValueError(
                    f"a text could form {head + tail!r} with the mark beside it"
                )

    @property
    def speakers(self) -> list[Role]:
        """The roles in index order, ending with the fallback for unknown roles."""
        return [*self.roles.values(), self.unknown]

    def refusals(self) -> list[list[str | None]]:
        """Return the transition errors indexed by state and role, with None for valid turns.

        States are indexed like `speakers`, followed by `START_STATE`. Any known role may follow
        an unknown one, so that a single invalid turn produces only one error.
        """

        def get_transition_error(state: str | None, name: str) -> str | None:
            if state in self.roles[name].follows:
                return None
            return f"{name} first" if state is START_STATE else f"{name} after {state}"

        def build_row(state: str | None) -> list[str | None]:
            return [
                *(get_transition_error(state, name) for name in self.roles),
                "unknown role",
            ]

        after_unknown = [*(None for _ in self.roles), "unknown role"]
        return [*map(build_row, self.roles), after_unknown, build_row(START_STATE)]

    def escaped(self, text: Column) -> Column:
        """Escape every control string in `text`."""
        return self._replaced(text, self._sites(), f"$1\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse `escaped` to recover the original text."""
        return self._replaced(text, self._sites() + escape_regex(self.escape), "$1")

    def _sites(self) -> str:
        """Build a regex capturing the first character of a control string, escaped or not."""
        escapes = f"{escape_regex(self.escape)}*+"
        suffixes = (
            "".join(escapes + escape_regex(character) for character in c[1:])
            for c in self.controls
        )
        patterns = (
            f"{escape_regex(c[0])}(?={suffix})"
            for c, suffix in zip(self.controls, suffixes)
        )
        return f"({'|'.join(patterns)})"

    def _replaced(self, text: Column, pattern: str, replacement: str) -> Column:
        # Fast path: most texts have no character that starts a control string and skip the regex.
        first_chars = lit(sorted({control[0] for control in self.controls}))
        may_match = exists(first_chars, lambda char: text.contains(char))
        return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(
            text
        )


def escape_regex(text: str) -> str:
    """Return a Spark regex that matches `text` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _build_assistant_roles(*delimiters: tuple[str, str]) -> dict[str, Role]:
    """Build roles for an optional system prompt, user/assistant turns and tool responses."""
    system, user, assistant, tool = delimiters
    return {
        "system": Role(*system, follows=(START_STATE,)),
        "user": Role(*user, follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            *assistant, follows=("user", "tool"), may_end=True, trained=True
        ),
        "tool": Role(*tool, follows=("assistant", "tool")),
    }


BRACKET_TEMPLATE = ChatTemplate(
    roles=_build_assistant_roles(
        ("<<SYS>>\n", "\n<</SYS>>\n"),
        ("[INST] ", " [/INST]"),
        ("[REPLY] ", "</s>"),
        ("[TOOL] ", " [/TOOL]"),
    ),
    unknown=Role("[ROLE] ", " [/ROLE]"),
    after_name=" [SAYS] ",
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[SAYS]", "[/ROLE]"),
    ),
    start="<s>",
)

CHATML_TEMPLATE = ChatTemplate(
    roles=_build_assistant_roles(
        ("<|im_start|>system\n", "<|im_end|>\n"),
        ("<|im_start|>user\n", "<|im_end|>\n"),
        ("<|im_start|>assistant\n", "<|im_end|>\n"),
        ("<|im_start|>tool\n", "<|im_end|>\n"),
    ),
    unknown=Role("<|im_start|>named ", "<|im_end|>\n"),
    after_name="<|im_sep|>",
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    train_closing=True,
)
