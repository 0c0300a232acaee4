-- Votes per vote type code with its stored label (DuckDB).
WITH c AS (SELECT VoteTypeId, COUNT(*) AS votes FROM vote_history GROUP BY VoteTypeId)
SELECT c.VoteTypeId, t.Name, c.votes FROM c LEFT JOIN vote_types t ON t.Id = c.VoteTypeId
