"""A brute-force reference implementation of conversation repair, and synthetic conversations for tests."""

import functools
import hashlib
import itertools
import random
import re

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def make_conversation(conv_id, n_rows, seed):
    """Generate random turns covering every fault type, including duplicate and null turn numbers."""
    rng = random.Random(seed)
    roles = [
        "user",
        "assistant",
        "user",
        "assistant",
        "system",
        "tool",
        "User",
        "agent",
        None,
    ]
    texts = ["Hi.", "Why? \n", "so", "Ünï…", "", " \t", None]
    texts += [f"Line {n}{'.' * (n % 3)}" for n in range(3 * n_rows)]
    turn_numbers = [None, *range(2 * n_rows)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(n_rows)
    ]


def brute_force_min_cost_repair(
    role_codes, faults, rerole_cost=3, delete_cost=4, insert_cost=3, truncation_cost=3
):
    """Return the minimum-cost (cost, audit, repaired role codes), trying every edit the role grammar allows."""

    @functools.cache
    def repair_suffix(index, last_role, inserts_left):
        candidates = (
            [(0, "", "")] if index == len(role_codes) and last_role in ("", "a") else []
        )
        expected_role = "a" if last_role == "u" else "u"
        edits = (
            [("I", insert_cost, index, expected_role, inserts_left - 1)]
            if inserts_left
            else []
        )
        if index < len(role_codes):
            edits.append(("D", delete_cost, index + 1, "", 3))
            if faults[index] not in "bd":
                penalty = truncation_cost * (faults[index] == "t")
                edits.append(("R", rerole_cost + penalty, index + 1, expected_role, 3))
                if role_codes[index] == expected_role or (
                    role_codes[index],
                    last_role,
                ) == ("s", ""):
                    edits.append(("K", penalty, index + 1, role_codes[index], 3))
        for edit_code, cost, next_index, output_role, next_inserts_left in edits:
            if suffix := repair_suffix(
                next_index, output_role or last_role, next_inserts_left
            ):
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], output_role + suffix[2])
                )
        return min(candidates, default=None)

    for index in reversed(range(len(role_codes))):
        repair_suffix(index, "", 3)
    cost, audit, repaired_roles = repair_suffix(0, "", 3)
    assert re.fullmatch("(s?(ua)+)?", repaired_roles)
    return cost, audit, repaired_roles


def reference_repair(rows):
    """Return one conversation's repair report (without `conv_id`) and its repaired (role, text) pairs."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows if row[0]}
    last_chars = [text.rstrip(" \t\n\x0b\x0c\r")[-1:] for _, text in messages]
    faults = "".join(
        (
            "b"
            if not last_char
            else (
                "d"
                if messages[index] in messages[:index]
                else "-" if last_char in ".!?" else "t"
            )
        )
        for index, last_char in enumerate(last_chars)
    )
    role_codes = [role[:1] for role, _ in messages]
    cost, audit, repaired_roles = brute_force_min_cost_repair(role_codes, faults)

    repaired, remaining = [], iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(remaining)
        if edit != "D":
            repaired.append(
                (role if edit == "K" else ROLES[repaired_roles[len(repaired)]], text)
            )
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        first + second not in ("su", "ua", "au")
        for first, second in itertools.pairwise(role_codes)
    )
    return (
        n_gaps,
        *map(faults.count, "bdt"),
        n_illegal_transitions,
        cost,
        audit,
    ), repaired


def digest(messages):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()
