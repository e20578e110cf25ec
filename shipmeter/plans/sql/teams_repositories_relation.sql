SELECT teamName, repo AS repositoryNameWithOwner
FROM entries
JOIN teams_to_show USING (teamName)
