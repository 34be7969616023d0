"""DataFrame operators over the article, reaction and account tables."""
