-- needs: decision_star
-- Decisions of the overview window, 2025-03-08 to 2025-03-22.
SELECT * FROM decision_star WHERE schedule_date BETWEEN DATE '2025-03-08' AND DATE '2025-03-22'
