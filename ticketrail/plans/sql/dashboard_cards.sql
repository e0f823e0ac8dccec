-- uses: named_orders
SELECT count(*) AS total_orders, count(DISTINCT restaurant) AS restaurants, count(DISTINCT category) AS categories,
       least(restaurants, 10) AS restaurants_shown, least(categories, 10) AS categories_shown
FROM named_orders
