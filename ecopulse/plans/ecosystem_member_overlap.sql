-- Live members shared by each pair of ecosystem names, with the Jaccard index.
WITH m AS (
    SELECT DISTINCT ue.user_id, e.name AS ecosystem
    FROM users_ecosystems ue JOIN ecosystem e ON e.id = ue.ecosystem_id
    JOIN users u ON u.id = ue.user_id AND u.deleted_at IS NULL
), s AS (
    SELECT ecosystem, count(*) AS members FROM m GROUP BY 1
), p AS (
    SELECT a.ecosystem AS ecosystem_a, b.ecosystem AS ecosystem_b, count(*) AS shared
    FROM m a JOIN m b ON a.user_id = b.user_id AND a.ecosystem COLLATE "binary" < b.ecosystem COLLATE "binary"
    GROUP BY 1, 2
)
SELECT p.ecosystem_a, p.ecosystem_b, p.shared, sa.members AS members_a, sb.members AS members_b,
       p.shared / (sa.members + sb.members - p.shared) AS jaccard
FROM p JOIN s sa ON sa.ecosystem = p.ecosystem_a JOIN s sb ON sb.ecosystem = p.ecosystem_b
