"""Single-machine reference implementations of the iterative graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

TRIAD_PATTERNS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}


class Graph:
    def __init__(self, rows):
        self.mentioned = {user for row in rows if None not in row for user in row}
        self.edges = {
            (src, dst) for src, dst in rows if None not in (src, dst) and src != dst
        }
        self.users = {user for edge in self.edges for user in edge}
        self.followees = defaultdict(set)
        self.followers = defaultdict(set)
        self.neighbours = defaultdict(set)
        for src, dst in self.edges:
            self.followees[src].add(dst)
            self.followers[dst].add(src)
            self.neighbours[src].add(dst)
            self.neighbours[dst].add(src)

    def distances(self, source, adjacency=None):
        adjacency = self.followees if adjacency is None else adjacency
        hops, queue = {source: 0}, [source]
        for user in queue:
            for neighbour in adjacency[user] - hops.keys():
                hops[neighbour] = hops[user] + 1
                queue.append(neighbour)
        return hops

    def _components(self, get_members):
        components = {}
        for user in self.mentioned:
            if user not in components:
                members = get_members(user)
                components |= dict.fromkeys(members, (min(members), len(members)))
        return sorted((user, *component) for user, component in components.items())

    def weak_components(self):
        return self._components(lambda user: self.distances(user, self.neighbours))

    def strong_components(self):
        return self._components(
            lambda user: self.distances(user).keys()
            & self.distances(user, self.followers)
        )

    def nearest_sources(self, sources):
        distances = {source: self.distances(source) for source in sources}
        return sorted(
            (
                user,
                *min(
                    (
                        (hops[user], source)
                        for source, hops in distances.items()
                        if user in hops
                    ),
                    default=(None, None),
                ),
            )
            for user in self.users | set(sources)
        )

    def page_rank(self, sources, iterations):
        scores = {user: 1 / len(sources) for user in sources}
        for _ in range(iterations):
            dangling_mass = sum(
                score for user, score in scores.items() if not self.followees[user]
            )
            next_scores = Counter(
                {user: (0.15 + 0.85 * dangling_mass) / len(sources) for user in sources}
            )
            for user, score in scores.items():
                for followee in self.followees[user]:
                    next_scores[followee] += 0.85 * score / len(self.followees[user])
            scores = dict(next_scores)
        return scores

    def hubs_and_authorities(self, iterations):
        def propagate_scores(scores, adjacency):
            sums = {
                user: sum(scores[neighbour] for neighbour in adjacency[user])
                for user in self.users
            }
            total = sum(sums.values())
            return {user: value / total for user, value in sums.items()}

        hubs = dict.fromkeys(self.users, 1.0)
        for _ in range(iterations):
            authorities = propagate_scores(hubs, self.followers)
            hubs = propagate_scores(authorities, self.followees)
        return hubs, authorities

    def core_numbers(self):
        cores, remaining, k = {}, set(self.users), 1
        while remaining:
            peeled = {
                user
                for user in remaining
                if len(self.neighbours[user] & remaining) <= k
            }
            cores |= dict.fromkeys(peeled, k)
            remaining -= peeled
            k += not peeled
        return sorted(
            (user, len(self.neighbours[user]), core) for user, core in cores.items()
        )

    def truss(self):
        adjacency = {
            user: set(neighbours) for user, neighbours in self.neighbours.items()
        }
        while True:
            support = {
                (a, b): len(adjacency[a] & adjacency[b])
                for a in adjacency
                for b in adjacency[a]
            }
            low_support_edges = [
                edge for edge, triangles in support.items() if triangles < 2
            ]
            if not low_support_edges:
                return sorted(
                    (a, b, triangles) for (a, b), triangles in support.items() if a < b
                )
            for a, b in low_support_edges:
                adjacency[a].remove(b)

    def label_communities(self, iterations):
        friends = {
            user: mutuals
            for user in self.users
            if (mutuals := self.followees[user] & self.followers[user])
        }
        labels = {user: user for user in friends}
        for _ in range(iterations):
            votes = {
                user: Counter(labels[voter] for voter in friends[user] | {user})
                for user in friends
            }
            labels = {
                user: min((-count, label) for label, count in counts.items())[1]
                for user, counts in votes.items()
            }
        sizes = Counter(labels.values())
        return sorted((user, label, sizes[label]) for user, label in labels.items())

    def modularity(self, community):
        degree_sums = Counter(
            community[user] for user in self.users for _ in self.neighbours[user]
        )
        internal_degree = sum(
            community[user] == community[other]
            for user in self.users
            for other in self.neighbours[user]
        )
        return internal_degree / degree_sums.total() - sum(
            (count / degree_sums.total()) ** 2 for count in degree_sums.values()
        )

    def betweenness(self):
        scores = dict.fromkeys(self.users, 0.0)
        for source in self.users:
            depth = self.distances(source)
            parents = {
                user: [
                    p for p in self.followers[user] if depth.get(p) == depth[user] - 1
                ]
                for user in depth
            }
            path_counts = {}
            for user in depth:
                path_counts[user] = (
                    sum(path_counts[parent] for parent in parents[user]) or 1
                )
            dependency = Counter()
            for user in reversed(depth):
                for parent in parents[user]:
                    dependency[parent] += (
                        path_counts[parent] / path_counts[user] * (1 + dependency[user])
                    )
                if user != source:
                    scores[user] += dependency[user] / (
                        len(self.users) * (len(self.users) - 1)
                    )
        return scores

    def triad_census(self):
        codes = {
            frozenset(
                (order["abc".index(edge[0])], order["abc".index(edge[1])])
                for edge in pattern.split()
            ): code
            for code, pattern in TRIAD_PATTERNS.items()
            for order in permutations(range(3))
        }
        census = dict.fromkeys(TRIAD_PATTERNS, 0)
        wedges = (
            (user, *endpoints)
            for user in self.users
            for endpoints in combinations(self.neighbours[user], 2)
        )
        for triad in {tuple(sorted(wedge)) for wedge in wedges}:
            triad_edges = frozenset(
                (i, j)
                for i, j in permutations(range(3), 2)
                if (triad[i], triad[j]) in self.edges
            )
            census[codes[triad_edges]] += 1
        return sorted(census.items())
