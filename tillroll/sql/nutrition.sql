-- The nutrition drinks and foods.
SELECT unnest([
    '滋養強壮ドリンク（一般品）', '滋養強壮ドリンク（医薬部外品）', '栄養補給ドリンク', 'ビネガードリンク',
    '栄養補給錠剤・錠菓', '栄養補給菓子', 'その他栄養補給食品'
]) AS category_name
