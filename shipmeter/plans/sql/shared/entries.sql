-- The repository entries of the team table, repeats included.
SELECT name AS teamName, unnest(repositories.nodes).nameWithOwner AS repo
FROM teams
