SELECT id, order_id,
       replace(split_part(replace(category_tree, ';', '|'), ',', 1), '{', '') AS cat_1,
       replace(split_part(replace(category_tree, ';', '|'), ',', 2), '}', '') AS cat_2,
       replace(split_part(replace(category_tree, ';', '|'), ',', 3), '}', '') AS cat_3,
       replace(split_part(replace(category_tree, ';', '|'), ',', 4), '}', '') AS cat_4,
       replace(split_part(replace(category_tree, ';', '|'), ',', 5), '}', '') AS cat_5
FROM order_goods
