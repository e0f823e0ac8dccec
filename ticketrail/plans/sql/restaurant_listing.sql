SELECT row_number() OVER (ORDER BY name, id) AS place, id, name, category FROM restaurants
