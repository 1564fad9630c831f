"""A plain, one-request-at-a-time replay of account requests, used to check the Spark job."""

from __future__ import annotations

import re
from collections import Counter


def parse_int(text):
    if text is None or not re.fullmatch(r"-?\d+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def non_empty(v):
    return v is not None and v != ""


CHANGES = {"sign_up", "add_admin", "change_team", "change_password", "change_username", "delete_account", "remove_account"}


def replay(accounts, requests, valid_teams, trail=None):
    """accounts: list of 7-tuples; requests: list of dicts; returns the final rows.

    Requests with a session_id act as the account that the session logged in to,
    and bring the ids of new accounts with them. For each request, ``trail`` gets who acted
    under which username and role, and whether it took effect.
    """
    rows = [list(r) for r in accounts]
    seen, sessions = set(), {}
    for req in sorted(requests, key=lambda r: r["request_id"]):
        rid = req["request_id"]
        if rid in seen:
            continue
        seen.add(rid)
        action = req["action"]
        if "session_id" in req:
            uid, new_id = sessions.get(req["session_id"]), req["new_user_id"]
            matching = [r for r in rows if (r[1], r[2]) == (req["username"], req["password"])]
            if action == "log_in" and len(matching) == 1:
                sessions[req["session_id"]] = matching[0][0]
        else:
            uid, new_id = req["user_id"], -rid - 1
        if trail is not None:
            opened = matching[0][0] if action == "log_in" and len(matching) == 1 else None
            actor = uid if opened is None else opened
            known = [{r[i] for r in rows if r[0] == actor} for i in (1, 6)]
            held = Counter(map(tuple, rows))
        names = {r[1] for r in rows}
        mine = [r for r in rows if r[0] == uid] if uid is not None else []
        is_admin = any(r[6] == "admin" for r in mine)
        if action == "sign_up":
            complete = None not in (req["username"], req["password"], req["first_name"], req["last_name"])
            if complete and new_id is not None and req["username"] not in names:
                rows.append([new_id, req["username"], req["password"], req["first_name"],
                             req["last_name"], -1, "user"])
        elif action == "add_admin":
            filled = non_empty(req["username"]) and non_empty(req["password"])
            if is_admin and filled and new_id is not None and req["username"] not in names:
                rows.append([new_id, req["username"], req["password"], req["username"], "", -1, "admin"])
        elif action == "change_team":
            team = parse_int(req["team_input"])
            if team is not None and team != -1 and team in valid_teams and mine:
                for r in mine:
                    r[5] = team
        elif action == "change_password":
            new, confirm = req["new_password"], req["confirm_password"]
            matching = [r for r in mine if r[2] == req["password"]]
            if new is not None and new == confirm and len(matching) == 1:
                kept = list(matching[0])
                kept[2] = new
                rows = [r for r in rows if r[0] != uid] + [kept]
        elif action == "change_username":
            new = req["new_username"]
            if non_empty(new) and new not in names and mine:
                for r in mine:
                    r[1] = new
        elif action == "delete_account":
            if uid is not None:
                rows = [r for r in rows if r[0] != uid]
        elif action == "remove_account":
            target = parse_int(req["target_input"])
            if is_admin and target is not None and target != uid:
                rows = [r for r in rows if r[0] != target]
        if trail is not None:
            effect = opened is not None if action == "log_in" else held != Counter(map(tuple, rows)) if action in CHANGES else None
            trail.append((rid, actor, *(v.pop() if len(v) == 1 else None for v in known), effect))
    return [tuple(r) for r in rows]
