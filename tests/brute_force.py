"""Brute-force reference implementations for testing the operators."""


def edit_distance(source: str, target: str) -> int:
    current_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, current_row = current_row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
    return current_row[-1]


def components_of(groups) -> dict:
    """Map each group member to the smallest member of its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components |= dict.fromkeys(merged, merged)
    return {member: min(component) for member, component in components.items()}
