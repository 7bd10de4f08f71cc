"""A reference sentence in several languages, keyed by script, giving baseline token counts for any vocabulary."""

REFERENCE_TEXTS = {
    "latin": [
        "Every morning the baker opens the shop before sunrise, and children buy fresh bread on their way to school.",
        "Joka aamu leipuri avaa kaupan ennen auringonnousua, ja lapset ostavat tuoretta leipää matkalla kouluun.",
        "Mỗi buổi sáng người thợ làm bánh mở cửa hàng trước khi mặt trời mọc, và trẻ em mua bánh mì trên đường đi học.",
    ],
    "greek": [
        "Κάθε πρωί ο φούρναρης ανοίγει το μαγαζί πριν βγει ο ήλιος, και τα παιδιά αγοράζουν φρέσκο ψωμί."
    ],
    "cyrillic": [
        "Каждое утро пекарь открывает магазин до восхода солнца, и дети покупают свежий хлеб по дороге в школу.",
        "Күн сайын таңертең наубайшы дүкенді күн шықпай ашады, ал балалар мектепке бара жатып нан сатып алады.",
    ],
    "armenian": [
        "Ամեն առավոտ հացթուխը բացում է խանութը արևածագից առաջ, և երեխաները թարմ հաց են գնում։"
    ],
    "hebrew": [
        "בכל בוקר האופה פותח את החנות לפני הזריחה, והילדים קונים לחם טרי בדרך לבית הספר."
    ],
    "arabic": [
        "في كل صباح يفتح الخباز المتجر قبل شروق الشمس، ويشتري الأطفال الخبز الطازج في طريقهم إلى المدرسة."
    ],
    "indic_or_thai": [
        "हर सुबह दुकानदार सूरज निकलने से पहले दुकान खोलता है, और बच्चे स्कूल जाते समय ताज़ी रोटी खरीदते हैं।",
        "প্রতিদিন সকালে দোকানদার সূর্য ওঠার আগে দোকান খোলেন, আর শিশুরা স্কুলে যাওয়ার পথে রুটি কেনে।",
        "ทุกเช้าคนทำขนมปังเปิดร้านก่อนพระอาทิตย์ขึ้น และเด็กๆ ซื้อขนมปังระหว่างทางไปโรงเรียน",
    ],
    "georgian_to_khmer": [
        "ყოველ დილით მცხობელი მაღაზიას მზის ამოსვლამდე აღებს და ბავშვები ახალ პურს ყიდულობენ."
    ],
    "han_or_kana": [
        "每天早上，面包师在太阳出来之前开门，孩子们在上学的路上买新鲜的面包。",
        "毎朝パン屋は日の出の前に店を開け、子どもたちは学校へ行く途中で焼きたてのパンを買います。",
    ],
    "hangul": [
        "매일 아침 빵집 주인은 해가 뜨기 전에 가게를 열고, 아이들은 학교에 가는 길에 신선한 빵을 삽니다."
    ],
}
