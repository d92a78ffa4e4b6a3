WITH edges AS (FROM (${creator_visitor_edges}) WHERE user_id <> '' AND session_creator <> ''),
contacts AS (SELECT user_id, session_creator AS contact FROM edges UNION SELECT session_creator, user_id FROM edges),
pairs AS (
    SELECT a.user_id, b.user_id AS suggested_user_id, count(*) AS mutual_contacts
    FROM contacts a JOIN contacts b USING (contact)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    p.*,
    row_number() OVER (PARTITION BY p.user_id ORDER BY mutual_contacts DESC, suggested_user_id)::INT AS suggestion_rank
FROM pairs p ANTI JOIN contacts c ON c.user_id = p.user_id AND c.contact = p.suggested_user_id
QUALIFY suggestion_rank <= 5
