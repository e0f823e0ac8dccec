WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, restaurant_id, created_at::DATE) AS meal, menu_item_id AS item
    FROM food_orders
    WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL AND menu_item_id IS NOT NULL AND created_at IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS item_meals, max(meal) OVER () AS all_meals FROM contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS meals, a.item_meals AS meals_a, b.item_meals AS meals_b,
       count(*) * a.all_meals / (a.item_meals * b.item_meals) AS lift
FROM counted a JOIN counted b ON b.meal = a.meal AND a.item < b.item
GROUP BY a.item, b.item, a.item_meals, b.item_meals, a.all_meals
HAVING count(*) >= 2
