"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict


def reference_component_ids(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [component_ids[node] for node in nodes]
